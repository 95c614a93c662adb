"""Time series statistics: smoothing, trends, correlation, forecasts and sketches."""

"""Feature engineering and machine learning models for time series."""

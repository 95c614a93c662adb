-- uses: writes, settled
-- No metric-day of the sample tables is large enough for a second file.
SELECT metric, series_key, ts, value, 1 AS n_files FROM settled

-- uses: writes, usable, steps
SELECT metric, series_key, ts, (value - prev_value) / step_s AS value
FROM steps WHERE prev_ts IS NOT NULL

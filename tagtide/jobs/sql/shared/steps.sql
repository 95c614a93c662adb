-- Each usable point with the one before it and its position in the series.
SELECT *,
    lag(ts) OVER series AS prev_ts,
    lag(value) OVER series AS prev_value,
    (epoch_ms(ts) - epoch_ms(lag(ts) OVER series)) / 1000 AS step_s,
    row_number() OVER series - 1 AS position
FROM usable
WINDOW series AS (PARTITION BY metric, series_key ORDER BY ts)

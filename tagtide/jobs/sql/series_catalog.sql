-- uses: writes, usable, steps
SELECT metric, series_key, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(value, ts) AS last_value, median(step_s) AS step_s
FROM steps GROUP BY ALL

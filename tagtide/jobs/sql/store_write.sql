-- uses: writes, settled
SELECT metric, ts::DATE AS day, count(*) AS n_points, count(DISTINCT series_key) AS n_series,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_missing,
    sum(value) FILTER (isfinite(value)) AS value_sum,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM settled GROUP BY ALL

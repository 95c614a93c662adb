-- uses: writes, settled
SELECT metric, any_value(n_writes) AS n_writes, count(*) AS n_points,
    count(DISTINCT series_key) AS n_series,
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_missing,
    min(ts) AS first_ts, max(ts) AS last_ts,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM settled JOIN (SELECT metric, count(*) AS n_writes FROM writes GROUP BY ALL) USING (metric)
GROUP BY metric

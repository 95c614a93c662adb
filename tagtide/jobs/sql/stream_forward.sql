-- uses: writes
SELECT metric, series_key, count(DISTINCT ts) AS n_times,
    min(ts) AS first_ts, max(ts) AS last_ts, max(value) AS max_value
FROM writes WHERE isfinite(value) GROUP BY ALL

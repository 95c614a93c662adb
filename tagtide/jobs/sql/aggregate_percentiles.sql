-- uses: writes, usable
WITH hourly AS (
    SELECT metric, series_key, date_trunc('hour', ts) AS ts, avg(value) AS mean
    FROM usable GROUP BY ALL
)
SELECT metric, ts, count(*) AS n_series,
    quantile_cont(mean, 0.5) AS p50, quantile_cont(mean, 0.75) AS p75,
    quantile_cont(mean, 0.9) AS p90,
    quantile_cont(mean, 0.95) AS p95, quantile_cont(mean, 0.99) AS p99
FROM hourly GROUP BY ALL

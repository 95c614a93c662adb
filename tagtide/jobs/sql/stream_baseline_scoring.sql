-- uses: writes
WITH baselines AS (
    SELECT metric, series_key, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM writes WHERE isfinite(value) AND received_at < '2024-03-08'
    GROUP BY ALL HAVING count(*) >= 12 AND min(value) < max(value)
)
SELECT write_id, metric, series_key, ts, value, (value - mean) / deviation AS score
FROM writes LEFT JOIN baselines USING (metric, series_key)
WHERE isfinite(value) AND received_at >= '2024-03-08'

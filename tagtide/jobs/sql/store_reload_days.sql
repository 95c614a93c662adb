-- uses: writes
WITH loads AS (
    SELECT 1 AS load_no, * FROM writes WHERE received_at < '2024-03-08 02:00:00'
    UNION ALL
    SELECT 2, * FROM writes WHERE ts >= '2024-03-08'
), days AS (
    SELECT metric, ts::DATE AS day, load_no, count(*) AS n_points,
        sum(value) FILTER (isfinite(value)) AS value_sum
    FROM (SELECT DISTINCT ON (load_no, metric, series_key, ts) * FROM loads ORDER BY write_id DESC)
    GROUP BY ALL
)
SELECT * FROM days QUALIFY load_no = max(load_no) OVER (PARTITION BY metric, day)

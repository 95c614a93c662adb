-- uses: writes
WITH stored AS (
    SELECT run_no, run_at, metric, series_key, ts, value
    FROM writes JOIN (VALUES (1, TIMESTAMP '2024-03-08'), (2, TIMESTAMP '2024-03-10 12:00:00'))
        AS runs(run_no, run_at) ON received_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_no, metric, series_key, ts ORDER BY write_id DESC) = 1
        AND isfinite(value)
)
SELECT metric, series_key, ts, arg_max(value, run_no) AS value, max(run_no) AS run_no
FROM stored
WHERE ts BETWEEN '2024-03-04' AND run_at
    AND (run_no = 1 OR ts >= '2024-03-07 23:00:00'
         OR metric NOT IN (SELECT metric FROM stored WHERE run_no = 1))
GROUP BY 1, 2, 3

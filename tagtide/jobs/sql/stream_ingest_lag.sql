-- uses: writes
WITH windowed AS (
    SELECT metric, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag_s,
        time_bucket(INTERVAL 30 MINUTE, received_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM writes
)
SELECT metric, window_start, count(*) AS n_writes, count(*) FILTER (lag_s > 600) AS n_late,
    max(lag_s) AS max_lag_s
FROM windowed GROUP BY ALL

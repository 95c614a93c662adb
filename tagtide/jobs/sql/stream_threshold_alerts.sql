-- uses: writes
WITH breaches AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY metric, series_key ORDER BY ts) AS quiet
    FROM writes
    WHERE isfinite(value)
        AND (metric = 'cpu.user' AND value > 80 OR metric = 'http.latency' AND value > 200)
), numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 90 MINUTE)
        OVER (PARTITION BY metric, series_key ORDER BY ts) AS episode
    FROM breaches
)
SELECT metric, series_key, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_breaches, max(value) AS peak
FROM numbered GROUP BY metric, series_key, episode

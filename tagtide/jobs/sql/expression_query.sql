-- uses: writes, usable, last_day
WITH operands AS (
    SELECT tags['dc'] AS dc, time_bucket(INTERVAL 10 MINUTE, ts) AS ts,
        coalesce(sum(value) FILTER (metric = 'http.errors'), 0) AS m1,
        coalesce(sum(value) FILTER (metric = 'http.requests'), 0) AS m2
    FROM last_day
    WHERE metric IN ('http.errors', 'http.requests') AND dc IN ('alder', 'birch', 'cedar')
    GROUP BY ALL
), outputs AS (
    SELECT 'error_percent' AS id, dc, ts, 100 * m1 / nullif(m2, 0) AS value FROM operands
    UNION ALL
    SELECT 'good', dc, ts, m2 - m1 FROM operands
)
SELECT id, 'Expression ' || id AS alias, dc, ts, value FROM outputs

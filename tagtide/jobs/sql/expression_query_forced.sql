-- uses: writes, usable, last_day
WITH hourly AS (
    SELECT metric, series_key, tags['role'] AS role, date_trunc('hour', ts) AS ts,
        max(value) AS peak
    FROM last_day
    WHERE metric IN ('cpu.user', 'cpu.system') AND role IN ('web', 'db', 'cache', 'batch')
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(
        TIMESTAMP '2024-03-09 12:00:00', TIMESTAMP '2024-03-10 12:00:00', INTERVAL 1 HOUR)) AS ts
    FROM (SELECT DISTINCT metric, series_key, role FROM hourly)
), operands AS (
    SELECT role, ts,
        coalesce(avg(coalesce(peak, 0)) FILTER (metric = 'cpu.user'), 'NaN') AS m1,
        coalesce(avg(coalesce(peak, 0)) FILTER (metric = 'cpu.system'), 'NaN') AS m2
    FROM grid LEFT JOIN hourly USING (metric, series_key, role, ts) GROUP BY ALL
)
SELECT 'busy' AS id, ts, sum(m1 + m2) AS value, 1 AS n_series FROM operands GROUP BY ts
UNION ALL
SELECT 'idle', ts, sum(100 - m1 - m2), 1 FROM operands GROUP BY ts

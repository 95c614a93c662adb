-- uses: writes, usable, last_day
WITH per_dc AS (
    SELECT tags['dc'] AS dc, ts,
        sum(value) FILTER (metric = 'cpu.user') + sum(value) FILTER (metric = 'cpu.system') AS busy
    FROM last_day WHERE metric IN ('cpu.user', 'cpu.system') AND dc IN ('alder', 'birch', 'fjärd')
    GROUP BY ALL
)
SELECT 'sum' AS id, 'Expression sum' AS alias, ts, sum(coalesce(busy, 'NaN')) AS value
FROM per_dc GROUP BY ts

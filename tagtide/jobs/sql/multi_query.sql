-- uses: writes, usable, steps
WITH week AS (
    SELECT * FROM steps WHERE ts BETWEEN '2024-03-03 12:00:00' AND '2024-03-10 12:00:00'
)
SELECT 0 AS query_index, metric, json_object('role', tags['role'])::VARCHAR AS series_key, ts,
    quantile_cont(value, 0.95) AS value
FROM week WHERE metric = 'cpu.user' AND tags['role'] IN ('web', 'db', 'cache', 'batch') GROUP BY ALL
UNION ALL
SELECT 1, metric, '{}', ts, stddev_pop(value)
FROM week WHERE metric = 'inlet.temp' AND tags['dc'] IN ('alder', 'birch') GROUP BY ALL
UNION ALL
SELECT 2, metric, '{}', ts, median((value - prev_value) / step_s)
FROM week WHERE metric = 'net.out' AND prev_ts >= '2024-03-03 12:00:00' GROUP BY ALL

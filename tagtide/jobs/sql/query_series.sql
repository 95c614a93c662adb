-- uses: writes, usable, last_day
WITH rates AS (
    SELECT *, (value - lag(value) OVER series) / epoch(ts - lag(ts) OVER series) AS rate
    FROM last_day WHERE metric = 'net.in' AND tags['role'] IN ('web', 'db')
    WINDOW series AS (PARTITION BY series_key ORDER BY ts)
), answers AS (
    SELECT 0 AS query_index, metric, json_object('dc', tags['dc']) AS tags, ts, sum(value) AS value
    FROM last_day WHERE metric = 'cpu.user' AND tags['dc'] IN ('alder', 'birch') GROUP BY ALL
    UNION ALL
    SELECT 1, metric, json_object('role', tags['role']), ts, max(rate)
    FROM rates WHERE rate IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 2, metric, json_object(), ts, avg(value)
    FROM last_day WHERE metric = 'mem.used' GROUP BY ALL
)
SELECT query_index, metric, tags::VARCHAR AS series_key,
    list(ts ORDER BY ts) AS timestamps, list(value ORDER BY ts) AS vals
FROM answers GROUP BY ALL

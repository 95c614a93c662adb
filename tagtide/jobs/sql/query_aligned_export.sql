-- uses: writes, usable
WITH selected AS (
    SELECT query_index, metric, series_key, to_json(map([key], [tags[key]]))::VARCHAR AS grouped, ts,
        if(query_index = 1,
           (value - lag(value) OVER series) / epoch(ts - lag(ts) OVER series), value) AS value
    FROM usable JOIN (VALUES (0, 'cpu.user', 'dc'), (1, 'net.in', 'role'), (2, 'mem.used', 'rack'))
        AS asked(query_index, metric, key) USING (metric)
    WHERE ts BETWEEN '2024-03-04' AND '2024-03-10 12:00:00' AND tags[key] IS NOT NULL
    WINDOW series AS (PARTITION BY metric, series_key ORDER BY ts)
), linked AS (
    SELECT *, lag(ts) OVER series AS prev_ts, lag(value) OVER series AS prev_value
    FROM selected WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY metric, series_key ORDER BY ts)
), grid AS (
    SELECT * FROM (SELECT DISTINCT metric, grouped, ts FROM linked)
    JOIN (SELECT DISTINCT metric, grouped, series_key FROM linked) USING (metric, grouped)
), shares AS (
    SELECT query_index, grid.metric, grid.grouped, grid.ts,
        if(later.ts = grid.ts, value, prev_value
           + (value - prev_value) * epoch(grid.ts - prev_ts) / epoch(later.ts - prev_ts)) AS share
    FROM grid ASOF JOIN linked AS later
        ON grid.metric = later.metric AND grid.series_key = later.series_key AND grid.ts <= later.ts
)
SELECT query_index, metric, grouped AS series_key, ts,
    [avg(share), sum(share), max(share)][query_index + 1] AS value
FROM shares GROUP BY 1, 2, 3, 4

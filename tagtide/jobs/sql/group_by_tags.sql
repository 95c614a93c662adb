-- uses: writes, usable
WITH chosen AS (
    SELECT metric, json_object('dc', tags['dc'], 'role', tags['role'])::VARCHAR AS pair, ts, value
    FROM usable WHERE tags['dc'] IN ('alder', 'birch', 'cedar') AND tags['role'] IN ('web', 'db')
)
SELECT metric, pair IS NOT NULL AS grouped, coalesce(pair, '{}') AS series_key, ts,
    avg(value) AS value
FROM chosen GROUP BY metric, ts, ROLLUP (pair)

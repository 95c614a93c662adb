-- uses: writes, usable
SELECT metric, series_key, date_trunc('hour', ts) AS ts, '1h' AS resolution,
    count(*) AS n_points, avg(value) AS value
FROM usable WHERE ts < '2024-03-08' GROUP BY ALL
UNION ALL
SELECT metric, series_key, ts, 'raw', 1, value FROM usable WHERE ts >= '2024-03-08'

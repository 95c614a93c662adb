-- The maximum of each series per hour.
SELECT metric, series_key, date_trunc('hour', ts) AS ts, max(value) AS value
FROM usable GROUP BY ALL

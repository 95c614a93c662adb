-- uses: writes, usable
SELECT metric, series_key, date_trunc('hour', ts) AS ts, count(*) AS n,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY ALL

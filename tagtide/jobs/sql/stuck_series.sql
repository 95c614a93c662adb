-- uses: writes, usable
WITH hourly AS (
    SELECT metric, series_key, date_trunc('hour', ts) AS hour, count(*) AS n,
        if(min(value) = max(value), min(value), NULL) AS level
    FROM usable GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY metric, series_key ORDER BY hour)
        - row_number() OVER (PARTITION BY metric, series_key, level ORDER BY hour) AS island
    FROM hourly
)
SELECT metric, series_key, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
    sum(n)::BIGINT AS n_points, level AS value
FROM islands WHERE level IS NOT NULL
GROUP BY metric, series_key, level, island HAVING n_hours >= 4

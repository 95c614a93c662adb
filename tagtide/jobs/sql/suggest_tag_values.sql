SELECT (row_number() OVER (ORDER BY name))::INT AS pos, name
FROM (SELECT DISTINCT unnest(map_values(tags)) AS name FROM points)
WHERE name IS NOT NULL
QUALIFY pos <= 9999

SELECT (row_number() OVER (ORDER BY name))::INT AS pos, name
FROM (SELECT DISTINCT unnest(map_keys(tags)) AS name FROM points)
QUALIFY pos <= 9999

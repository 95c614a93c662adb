SELECT tag_key, tag_value, count(*) AS est_rows
FROM (SELECT unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM points)
GROUP BY tag_key, tag_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()

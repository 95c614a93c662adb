-- uses: writes
WITH pairs AS (
    SELECT DISTINCT metric, series_key,
        unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value
    FROM writes
)
SELECT metric, tag_key, sum(n)::BIGINT AS n_series, count(*) AS n_values,
    first(tag_value ORDER BY n DESC, tag_value) AS top_value, max(n) AS top_series
FROM (SELECT metric, tag_key, tag_value, count(*) AS n FROM pairs GROUP BY ALL)
GROUP BY ALL

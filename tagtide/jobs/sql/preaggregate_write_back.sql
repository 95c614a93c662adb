-- uses: writes, usable
WITH peaks AS (
    SELECT metric, any_value(tags) AS tags, date_trunc('hour', ts) AS hour, max(value) AS value
    FROM usable GROUP BY metric, series_key, hour
)
SELECT metric || '.total' AS metric,
    to_json(map_from_entries(list_sort(
        [entry FOR entry IN map_entries(tags) IF entry.key NOT IN ('host', 'job')]
    )))::VARCHAR AS series_key,
    hour::TIMESTAMP AS ts, sum(value) AS value
FROM peaks GROUP BY 1, 2, 3

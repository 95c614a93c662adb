-- uses: requests
WITH elements AS (
    SELECT request_id, generate_subscripts(elements, 1) AS position, unnest(elements) AS element
    FROM requests
), typed AS (
    SELECT request_id, position, element ->> 'metric' AS metric,
        (element -> 'tags')::MAP(VARCHAR, VARCHAR) AS tags,
        (element -> 'timestamp')::BIGINT AS stamp, (element -> 'value')::DOUBLE AS value
    FROM elements
    WHERE json_type(element, 'metric') = 'VARCHAR'
        AND json_type(element, 'timestamp') IN ('BIGINT', 'UBIGINT')
        AND json_type(element, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT metric,
    coalesce(to_json(map_from_entries(list_sort(map_entries(tags))))::VARCHAR, '{}') AS series_key,
    make_timestamp(stamp * if(abs(stamp) >= 1e10, 1000, 1000000)) AS ts,
    first(value ORDER BY request_id DESC, position DESC) AS value
FROM typed WHERE abs(stamp) < 1e13 GROUP BY ALL

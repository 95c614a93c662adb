-- One row per numeric entry of each successful query response.
WITH elements AS (
    SELECT response_id, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS element
    FROM query_responses WHERE status BETWEEN 200 AND 299
), entries AS (
    SELECT response_id, element ->> 'metric' AS metric,
        (element -> 'tags')::MAP(VARCHAR, VARCHAR) AS tags,
        unnest(map_entries((element -> 'dps')::MAP(VARCHAR, DOUBLE)), recursive := true)
    FROM elements
)
SELECT response_id, metric, value,
    coalesce(to_json(map_from_entries(list_sort(map_entries(tags))))::VARCHAR, '{}') AS series_key,
    make_timestamp(key::BIGINT * if(abs(key::BIGINT) >= 1e10, 1000, 1000000)) AS ts
FROM entries
WHERE metric IS NOT NULL AND value IS NOT NULL AND regexp_full_match(key, '-?\d{1,13}')

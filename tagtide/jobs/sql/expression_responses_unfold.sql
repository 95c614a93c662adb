WITH responses AS (
    SELECT DISTINCT response_id, json_extract(try_cast(body AS JSON), '$.outputs[*]') AS outputs
    FROM expr_responses WHERE status BETWEEN 200 AND 299
), outputs AS (
    SELECT response_id, generate_subscripts(outputs, 1) - 1 AS output_no, unnest(outputs) AS output
    FROM responses
), series AS (
    SELECT response_id, output_no, (meta -> 'index')::INT AS series_no,
        (meta -> 'tags')::MAP(VARCHAR, VARCHAR) AS tags
    FROM (SELECT *, unnest(json_extract(output, '$.meta[*]')) AS meta FROM outputs)
), cells AS (
    SELECT *, unnest(range(1, len(entry)))::INT AS series_no
    FROM (SELECT response_id, output_no, output ->> 'id' AS id,
              unnest((output -> 'dps')::DOUBLE[][]) AS entry FROM outputs)
)
SELECT response_id, output_no::INT AS output_no, id, series_no,
    coalesce(to_json(map_from_entries(list_sort(map_entries(tags))))::VARCHAR, '{}') AS series_key,
    make_timestamp(entry[1]::BIGINT * 1000) AS ts, entry[series_no + 1] AS value
FROM cells LEFT JOIN series USING (response_id, output_no, series_no)
WHERE entry[1] IS NOT NULL

WITH responses AS (
    SELECT DISTINCT response_id, json_extract(try_cast(body AS JSON), '$.outputs[*]') AS outputs
    FROM expr_responses WHERE status BETWEEN 200 AND 299
), outputs AS (
    SELECT response_id, generate_subscripts(outputs, 1) - 1 AS output_no,
        unnest(outputs) ->> 'id' AS id, (unnest(outputs) -> 'dps')::DOUBLE[][] AS dps
    FROM responses
)
SELECT response_id, output_no::INT AS output_no, row_no::INT AS row_no, id,
    make_timestamp(entry[1]::BIGINT * 1000) AS ts, list_sum(entry[2:]) AS value
FROM (SELECT *, generate_subscripts(dps, 1) - 1 AS row_no, unnest(dps) AS entry FROM outputs)
WHERE len(entry) > 1 AND entry[1] IS NOT NULL

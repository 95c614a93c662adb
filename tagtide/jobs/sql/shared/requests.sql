-- Each write request once, with its parsed body if that is an array, and what its log says.
SELECT request_id,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
        THEN json_extract(try_cast(body AS JSON), '$[*]') END AS elements,
    coalesce(last_attempt, 0) AS last_attempt,
    coalesce(delivered, false) AS delivered
FROM (SELECT DISTINCT request_id, body FROM put_bodies)
LEFT JOIN (
    SELECT request_id, max(attempt) AS last_attempt,
        bool_or(status BETWEEN 200 AND 299) AS delivered
    FROM send_log GROUP BY ALL
) USING (request_id)

-- uses: requests
SELECT request_id, len(elements)::INT AS n_points, last_attempt AS attempts_before,
    CASE
        WHEN delivered THEN 'delivered'
        WHEN n_points IS NULL THEN 'unreadable'
        WHEN n_points = 0 THEN 'empty'
        WHEN last_attempt >= 5 THEN 'exhausted'
        ELSE 'resent'
    END AS outcome,
    last_attempt + (outcome = 'resent')::INT AS attempts_after
FROM requests

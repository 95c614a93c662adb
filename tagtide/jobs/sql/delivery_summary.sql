-- uses: requests
SELECT metric, count(*) AS points, count(*) FILTER (delivered) AS success,
    count(*) FILTER (NOT delivered) AS failed,
    floor(100 * success / count(*) + 0.5)::INT AS success_pct
FROM (SELECT delivered, unnest(elements) ->> 'metric' AS metric FROM requests)
WHERE metric IS NOT NULL
GROUP BY metric

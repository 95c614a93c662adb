-- uses: calls
WITH valid AS (
    SELECT call_id, len(vals) AS n FROM calls WHERE reason IS NULL
), batches AS (
    SELECT call_id, least(20, n - start) AS size, (n + start // 20) % 7 AS refusals
    FROM (SELECT *, unnest(range(0, n, 20)) AS start FROM valid)
)
SELECT call_id, n AS points, count(size) AS batches,
    coalesce(sum(if(refusals >= 5, 5, refusals + 1)), 0)::BIGINT AS attempts,
    coalesce(sum(size) FILTER (refusals < 5), 0)::BIGINT AS success,
    coalesce(sum(size) FILTER (refusals >= 5), 0)::BIGINT AS failed
FROM valid LEFT JOIN batches USING (call_id)
GROUP BY ALL

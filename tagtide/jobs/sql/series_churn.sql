-- uses: writes
WITH lives AS (
    SELECT metric, series_key, list(DISTINCT ts::DATE) AS days FROM writes GROUP BY ALL
)
SELECT metric, day, count(*) AS n_active,
    count(*) FILTER (day = list_min(days)) AS n_first_seen,
    count(*) FILTER (day = list_max(days)) AS n_last_seen
FROM (SELECT *, unnest(days) AS day FROM lives) GROUP BY ALL

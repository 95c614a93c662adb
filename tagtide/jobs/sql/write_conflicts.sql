-- uses: writes
WITH rewritten AS (
    SELECT metric, series_key, ts, sum(copies) AS n_rows, count(*) AS n_writes,
        first(value ORDER BY write_id) IS DISTINCT FROM last(value ORDER BY write_id) AS corrected
    FROM writes JOIN (SELECT write_id, count(*) AS copies FROM points GROUP BY ALL) USING (write_id)
    GROUP BY ALL
)
SELECT metric, ts::DATE AS day, sum(n_rows)::BIGINT AS n_rows,
    sum(n_rows - n_writes)::BIGINT AS n_repeats, sum(n_writes - 1)::BIGINT AS n_overwritten,
    count(*) AS n_points, count(*) FILTER (corrected) AS n_corrected
FROM rewritten GROUP BY ALL

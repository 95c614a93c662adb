-- uses: period_cells, monthly
WITH splits AS (
    SELECT metric, name, ts AS shift_ts,
        avg(value) OVER earlier AS mean_before, avg(value) OVER later AS mean_after,
        var_pop(value) OVER earlier * count(*) OVER earlier
            + var_pop(value) OVER later * count(*) OVER later AS cost
    FROM monthly
    WINDOW earlier AS (
        PARTITION BY metric, name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), later AS (
        PARTITION BY metric, name ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
    QUALIFY count(*) OVER earlier >= 12 AND count(*) OVER later >= 12
)
SELECT DISTINCT ON (metric, name) metric, name, shift_ts, mean_before, mean_after
FROM (SELECT *, min(cost) OVER (PARTITION BY metric, name) AS lowest FROM splits)
WHERE cost - lowest <= 1e-9 * greatest(lowest, 1)
ORDER BY shift_ts

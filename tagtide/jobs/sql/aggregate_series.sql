-- uses: writes, settled
WITH groups AS (
    SELECT metric, ts, list(value) FILTER (isfinite(value)) AS vals,
        if(bool_or(isnan(value)), 'NaN'::DOUBLE, NULL) AS missing
    FROM settled GROUP BY ALL
)
SELECT metric, ts, coalesce(len(vals), 0) AS n,
    coalesce(list_sum(vals), missing) AS sum_value,
    coalesce(list_min(vals), missing) AS min_value,
    coalesce(list_max(vals), missing) AS max_value,
    coalesce(list_avg(vals), missing) AS avg_value,
    coalesce(list_stddev_pop(vals), missing) AS dev_value
FROM groups

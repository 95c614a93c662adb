-- uses: writes, usable, hourly_max
SELECT metric, series_key, ts, value, (count(*) OVER day_before)::INT AS n_baseline,
    CASE WHEN n_baseline >= 6 AND min(value) OVER day_before < max(value) OVER day_before
        THEN (value - avg(value) OVER day_before) / stddev_pop(value) OVER day_before
    END AS score
FROM hourly_max
WINDOW day_before AS (
    PARTITION BY metric, series_key ORDER BY ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)

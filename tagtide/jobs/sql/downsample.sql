-- uses: writes, usable
SELECT metric, series_key, time_bucket(INTERVAL 6 HOUR, ts) AS ts, count(*) AS n,
    sum(value) AS sum_value, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value, stddev_pop(value) AS dev_value, median(value) AS median_value,
    arg_min(value, usable.ts) AS first_value, arg_max(value, usable.ts) AS last_value
FROM usable GROUP BY ALL

-- uses: writes, usable, steps
SELECT metric, series_key, ts::DATE AS day,
    sum(if(value < prev_value, value, value - prev_value)) AS increase,
    count(*) FILTER (value < prev_value) AS n_resets
FROM steps WHERE metric IN ('net.in', 'net.out') AND prev_ts IS NOT NULL
GROUP BY ALL

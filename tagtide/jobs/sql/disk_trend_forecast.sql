-- uses: writes, usable
SELECT series_key, count(*) AS n_points,
    regr_slope(value, d) AS slope_per_day, regr_intercept(value, d) AS level_now,
    CASE
        WHEN level_now >= 100 THEN 0
        WHEN slope_per_day > 0.001 THEN (100 - level_now) / slope_per_day
    END AS days_to_full
FROM (SELECT *, epoch(ts - TIMESTAMP '2024-03-10 12:00:00') / 86400 AS d FROM usable)
WHERE metric = 'disk.used' AND d <= 0
GROUP BY series_key HAVING n_points >= 10

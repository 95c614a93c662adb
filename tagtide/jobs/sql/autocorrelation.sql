-- uses: writes, usable, hourly_max
WITH shifted AS (
    SELECT metric, series_key, lag_hours, ts + to_hours(lag_hours) AS ts, value AS earlier
    FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS lag_hours FROM hourly_max)
)
SELECT metric, series_key, lag_hours, count(*) AS n_pairs,
    if(min(value) < max(value) AND min(earlier) < max(earlier), corr(earlier, value), NULL) AS r
FROM hourly_max JOIN shifted USING (metric, series_key, ts)
GROUP BY ALL HAVING n_pairs >= 12

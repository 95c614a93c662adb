-- uses: writes, usable, steps
WITH holds AS (
    SELECT *, least(ts, prev_ts + INTERVAL 2 HOUR) AS until,
        unnest([prev_ts::DATE, prev_ts::DATE + 1]) AS day
    FROM steps WHERE prev_ts IS NOT NULL
), pieces AS (
    SELECT *, epoch(least(until, day + INTERVAL 1 DAY) - greatest(prev_ts, day)) AS held FROM holds
)
SELECT metric, series_key, day, sum(held) AS covered_s, sum(prev_value * held) / sum(held) AS value
FROM pieces WHERE held > 0 GROUP BY ALL

-- uses: writes, usable
WITH spells AS (
    SELECT incident_id, host, make_timestamp(epoch_us(started_at)) AS start,
        coalesce(make_timestamp(epoch_us(ended_at)), '2024-03-10 12:00:00') AS finish
    FROM incidents
), sides AS (
    SELECT incident_id, metric, series_key,
        if(ts < start, value, NULL) AS earlier, if(ts >= start, value, NULL) AS during
    FROM usable JOIN spells ON tags['host'] = host
    WHERE ts >= start - INTERVAL 24 HOURS AND ts < finish
)
SELECT incident_id, metric, series_key, count(earlier) AS n_before, avg(earlier) AS mean_before,
    count(during) AS n_during, avg(during) AS mean_during,
    if(min(earlier) < max(earlier), (mean_during - mean_before) / stddev_pop(earlier), NULL) AS score
FROM sides GROUP BY 1, 2, 3 HAVING n_before > 0 AND n_during > 0

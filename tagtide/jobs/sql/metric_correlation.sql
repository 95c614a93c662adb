-- uses: writes, usable
WITH hourly AS (
    SELECT tags['host'] AS host, metric, date_trunc('hour', ts) AS hour, max(value) AS v
    FROM usable GROUP BY ALL
)
SELECT host, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_hours,
    if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
FROM hourly AS a JOIN hourly AS b USING (host, hour)
WHERE a.metric < b.metric
GROUP BY ALL HAVING n_hours >= 24

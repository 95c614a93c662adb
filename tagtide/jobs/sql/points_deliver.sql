-- uses: writes, usable, steps
SELECT metric, series_key, batch_no, count(*)::INT AS n_points,
    min(ts) AS first_ts, max(ts) AS last_ts,
    least(batch_no % 7 + 1, 5)::INT AS attempts, if(batch_no % 7 < 5, 204, 503) AS status
FROM (SELECT *, position // 20 AS batch_no FROM steps)
GROUP BY ALL

-- uses: writes, usable, response_entries
WITH remote AS (
    SELECT metric, series_key, ts, first(value ORDER BY response_id DESC, value DESC) AS theirs
    FROM response_entries WHERE isfinite(value) GROUP BY ALL
)
SELECT metric, ts::DATE AS day,
    count(*) FILTER (value = theirs) AS n_equal,
    count(*) FILTER (value <> theirs) AS n_different,
    count(*) FILTER (theirs IS NULL) AS n_local_only,
    count(*) FILTER (value IS NULL) AS n_remote_only
FROM usable FULL JOIN remote USING (metric, series_key, ts)
GROUP BY ALL

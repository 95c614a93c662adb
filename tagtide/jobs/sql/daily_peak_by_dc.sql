-- uses: writes, usable
WITH peaks AS (
    SELECT metric, series_key, tags['dc'] AS dc, ts::DATE AS day, max(value) AS peak
    FROM usable WHERE dc IS NOT NULL GROUP BY ALL
)
SELECT metric, dc, day, count(*) AS n_series, sum(peak) AS value FROM peaks GROUP BY ALL

-- uses: writes, usable
SELECT metric, series_key, ts, value FROM usable
WHERE ts BETWEEN '2024-03-04' AND '2024-03-10 12:00:00'

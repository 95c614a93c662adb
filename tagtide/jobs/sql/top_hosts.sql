-- uses: writes, usable
WITH peaks AS (
    SELECT metric, ts::DATE AS day, tags['host'] AS host, max(value) AS peak,
        first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM usable WHERE host IS NOT NULL GROUP BY ALL
)
SELECT metric, day,
    (row_number() OVER (PARTITION BY metric, day ORDER BY peak DESC, host))::INT AS place,
    host, peak, peak_ts
FROM peaks QUALIFY place <= 10

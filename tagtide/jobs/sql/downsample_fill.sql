-- uses: writes, usable
WITH hourly AS (
    SELECT metric, series_key, date_trunc('hour', ts) AS ts, max(value) AS peak
    FROM usable WHERE ts BETWEEN '2024-03-04' AND '2024-03-10 12:00:00' GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(
        TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-10 12:00:00', INTERVAL 1 HOUR)) AS ts
    FROM (SELECT DISTINCT metric, series_key FROM hourly)
)
SELECT metric, series_key, ts, peak IS NULL AS filled, coalesce(peak, 0) AS with_zero,
    coalesce(peak, -1.5) AS with_scalar, coalesce(peak, 'NaN') AS with_nan, peak AS with_null
FROM grid LEFT JOIN hourly USING (metric, series_key, ts)

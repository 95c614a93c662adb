-- uses: writes, usable
WITH hourly AS (
    SELECT metric, series_key, tags['dc'] AS dc, date_trunc('hour', ts) AS hour,
        arg_max(value, ts) AS reading
    FROM usable WHERE metric IN ('net.in', 'net.out') AND dc IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT *, (reading - lag(reading) OVER series) / epoch(hour - lag(hour) OVER series) AS rate
    FROM hourly WINDOW series AS (PARTITION BY metric, series_key ORDER BY hour)
)
SELECT dc, hour AS ts,
    coalesce(sum(rate) FILTER (metric = 'net.in'), 0) AS rate_in,
    coalesce(sum(rate) FILTER (metric = 'net.out'), 0) AS rate_out,
    sum(rate) AS rate_total
FROM rates WHERE rate IS NOT NULL GROUP BY ALL

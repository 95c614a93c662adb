-- uses: writes, usable, steps
WITH ticks AS (
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 15 MINUTE, ts - INTERVAL 2 HOUR), ts, INTERVAL 15 MINUTE)) AS tick
    FROM steps
)
SELECT metric, series_key, tick AS ts,
    if(tick = ts, value, prev_value + (value - prev_value) * epoch(tick - prev_ts) / step_s)
        AS value
FROM ticks WHERE tick = ticks.ts OR tick > prev_ts AND step_s <= 7200

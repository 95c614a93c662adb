-- uses: writes, usable
SELECT metric, series_key, ts, value, count(*) OVER recent AS n,
    avg(value) OVER recent AS moving_avg
FROM usable
WINDOW recent AS (
    PARTITION BY metric, series_key ORDER BY epoch_ms(ts)
    RANGE BETWEEN 10799999 PRECEDING AND CURRENT ROW
)

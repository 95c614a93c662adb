-- uses: period_cells, monthly
WITH around AS (
    SELECT *, list(value) OVER (
        PARTITION BY metric, name ORDER BY ts
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING) AS near
    FROM monthly
), trends AS (
    SELECT *, month(ts) AS month,
        if(len(near) = 13, (list_sum(near) - near[1] / 2 - near[13] / 2) / 12, NULL) AS trend
    FROM around
), effects AS (
    SELECT metric, name, month, avg(value - trend) AS effect FROM trends GROUP BY ALL
), seasons AS (
    SELECT *, if(count(effect) OVER series = 12, effect - avg(effect) OVER series, NULL) AS seasonal
    FROM effects WINDOW series AS (PARTITION BY metric, name)
)
SELECT metric, name, ts, value, trend, seasonal, value - trend - seasonal AS remainder
FROM trends JOIN seasons USING (metric, name, month)

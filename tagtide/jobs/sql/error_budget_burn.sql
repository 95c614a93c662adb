-- uses: writes, usable
WITH hourly AS (
    SELECT tags['dc'] AS dc, date_trunc('hour', ts) AS ts,
        sum(if(metric = 'http.errors', value, 0)) AS errors,
        sum(if(metric = 'http.requests', value, 0)) AS requests
    FROM usable WHERE metric IN ('http.errors', 'http.requests') AND tags['dc'] IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, errors / nullif(requests, 0) / 1e-3 AS burn,
    sum(errors) OVER recent / nullif(sum(requests) OVER recent, 0) / 1e-3 AS long_burn,
    coalesce(burn > 6 AND long_burn > 6, false) AS alert
FROM hourly
WINDOW recent AS (PARTITION BY dc ORDER BY ts RANGE INTERVAL 5 HOUR PRECEDING)

-- uses: writes, usable
WITH operands AS (
    SELECT tags['host'] AS host, metric, ts, ts AS seen, sum(value) AS v FROM usable
    WHERE metric IN ('http.latency', 'cpu.user', 'disk.used') AND host IS NOT NULL GROUP BY ALL
)
SELECT host, ts,
    if(ts - a.seen <= INTERVAL 30 MINUTE, a.v, NULL) AS latency,
    if(ts - b.seen <= INTERVAL 30 MINUTE, b.v, NULL) AS cpu,
    if(ts - c.seen <= INTERVAL 30 MINUTE, c.v, NULL) AS disk
FROM (SELECT DISTINCT host, ts FROM operands)
ASOF LEFT JOIN (FROM operands WHERE metric = 'http.latency') AS a USING (host, ts)
ASOF LEFT JOIN (FROM operands WHERE metric = 'cpu.user') AS b USING (host, ts)
ASOF LEFT JOIN (FROM operands WHERE metric = 'disk.used') AS c USING (host, ts)

-- uses: writes, usable
WITH answers AS (
    SELECT tags['dc'] AS dc, ts, avg(value) AS value FROM usable
    WHERE metric = 'cpu.user' AND dc IN ('alder', 'birch', 'cedar') GROUP BY ALL
    UNION ALL
    SELECT NULL, ts, max(value) FROM usable WHERE metric = 'cpu.system' GROUP BY ts
)
SELECT ts, sum(value) AS value FROM answers
WHERE ts BETWEEN '2024-03-04' AND '2024-03-10 12:00:00'
GROUP BY ts ORDER BY ts

-- uses: period_cells, monthly
SELECT name[:-4] AS place, ts,
    max(value) FILTER (name ILIKE '%max') AS high,
    max(value) FILTER (name ILIKE '%min') AS low,
    high - low AS spread
FROM monthly WHERE metric = 'temperature' AND lower(name[-3:]) IN ('max', 'min')
GROUP BY place, ts

-- uses: writes, usable
SELECT metric, epoch_ms(ts) AS epoch_ms, sum(value) AS value FROM usable
WHERE ts BETWEEN '2024-03-10 11:00:00' AND '2024-03-10 12:00:00'
GROUP BY ALL

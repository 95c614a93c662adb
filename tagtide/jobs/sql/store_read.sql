-- uses: writes, settled
SELECT metric, series_key, ts, value FROM settled
WHERE metric = 'cpu.user' AND tags['dc'] = 'alder' AND tags['role'] = 'web'
    AND ts BETWEEN '2024-03-05' AND '2024-03-10'

-- uses: writes, usable, steps
SELECT metric, series_key, (position // 1000)::INT AS chunk_no,
    list(epoch_ms(ts) ORDER BY ts) AS timestamps, list(value ORDER BY ts) AS vals
FROM steps GROUP BY ALL

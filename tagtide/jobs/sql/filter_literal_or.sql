-- uses: writes, settled
SELECT metric, series_key, ts, value FROM settled
WHERE tags['dc'] IN ('alder', 'birch', 'fjärd') AND tags['role'] IN ('web', 'cache')

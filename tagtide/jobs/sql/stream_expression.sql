-- uses: writes, usable
SELECT series_key, ts, if(count(*) = 2, sum(value), 'NaN') AS value
FROM usable WHERE metric IN ('cpu.user', 'cpu.system') GROUP BY ALL

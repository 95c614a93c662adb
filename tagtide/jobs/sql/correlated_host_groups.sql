-- uses: writes, usable
WITH RECURSIVE hourly AS (
    SELECT tags['rack'] AS rack, tags['host'] AS host, date_trunc('hour', ts) AS hour,
        max(value) AS v
    FROM usable WHERE metric = 'cpu.user' AND rack IS NOT NULL AND host IS NOT NULL GROUP BY ALL
), links AS (
    SELECT rack, a.host AS via, b.host AS other
    FROM hourly AS a JOIN hourly AS b USING (rack, hour)
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v) AND corr(a.v, b.v) >= 0.6
), reached AS (
    SELECT rack, host, host AS via FROM hourly
    UNION
    SELECT rack, host, other FROM reached JOIN links USING (rack, via)
)
SELECT rack, host, min(via) AS group_host, count(*) AS group_size FROM reached GROUP BY ALL

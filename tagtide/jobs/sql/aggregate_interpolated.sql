-- uses: writes, usable, steps
WITH racked AS (
    SELECT *, tags['rack'] AS rack FROM steps WHERE rack IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT DISTINCT metric, rack, ts FROM racked)
    JOIN (SELECT DISTINCT metric, rack, series_key FROM racked) USING (metric, rack)
), shares AS (
    SELECT grid.metric, grid.rack, grid.ts,
        if(later.ts = grid.ts, value,
           prev_value + (value - prev_value) * epoch(grid.ts - prev_ts) / step_s) AS share
    FROM grid ASOF JOIN racked AS later
        ON grid.metric = later.metric AND grid.series_key = later.series_key AND grid.ts <= later.ts
)
SELECT metric, rack, ts, count(share) AS n_series, sum(share) AS value FROM shares GROUP BY ALL

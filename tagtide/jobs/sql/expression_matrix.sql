-- uses: writes, usable, last_day
WITH hourly AS (
    SELECT metric, series_key, tags['dc'] AS dc, date_trunc('hour', ts) AS ts, max(value) AS peak
    FROM last_day WHERE metric IN ('cpu.user', 'cpu.system') AND dc IS NOT NULL GROUP BY ALL
), per_dc AS (
    SELECT dc, ts,
        sum(peak) FILTER (metric = 'cpu.user') + sum(peak) FILTER (metric = 'cpu.system') AS busy
    FROM hourly GROUP BY ALL
), hours AS (
    SELECT ts, map_from_entries(list((dc, busy))) AS cells,
        (SELECT list_sort(list(DISTINCT dc)) FROM hourly) AS dcs
    FROM per_dc GROUP BY ts
)
SELECT 'busy' AS id, ts, len(dcs)::INT AS n_series, dcs,
    [coalesce(cells[dc], 'NaN') FOR dc IN dcs] AS vals
FROM hours

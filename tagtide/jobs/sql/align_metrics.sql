-- uses: writes, usable
WITH aligned AS (
    SELECT tags['host'] AS host, ts,
        sum(value) FILTER (metric = 'cpu.user') AS cpu,
        sum(value) FILTER (metric = 'disk.used') AS disk,
        sum(value) FILTER (metric = 'net.in') AS net
    FROM usable WHERE metric IN ('cpu.user', 'disk.used', 'net.in') AND host IS NOT NULL
    GROUP BY ALL
)
SELECT policy, host, ts,
    coalesce(cpu, fill) AS m1, coalesce(disk, fill) AS m2, coalesce(net, fill) AS m3
FROM (
    SELECT *, unnest(['zero', 'scalar', 'nan', 'null']) AS policy,
        unnest([0, 1.5, 'NaN'::DOUBLE, NULL]) AS fill
    FROM aligned
)

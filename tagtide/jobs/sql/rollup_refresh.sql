-- uses: writes, usable
SELECT tier, metric, series_key, date_trunc(unit, ts) AS ts, count(*) AS n,
    sum(value) AS sum_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(['1h', '1d']) AS tier, unnest(['hour', 'day']) AS unit FROM usable)
GROUP BY ALL

-- uses: writes, settled
WITH renamed AS (
    SELECT regexp_replace(metric, '^App\.', 'app.') AS metric, ts, value, write_id,
        to_json(map_from_entries(list_sort([
            {'key': if(entry.key = 'Host', 'host', entry.key),
             'value': CASE WHEN entry.key = 'dc' AND entry.value = 'Alder' THEN 'alder'
                           WHEN entry.key = 'iface' AND entry.value = 'eth1' THEN 'eth0'
                           ELSE entry.value END}
            FOR entry IN map_entries(tags) IF entry.key <> 'Host' OR tags['host'] IS NULL
        ])))::VARCHAR AS series_key
    FROM settled WHERE tags['dc'] IS DISTINCT FROM 'dune'
)
SELECT metric, series_key, ts, arg_max_null(value, write_id) AS value, count(*)::INT AS n_merged
FROM renamed GROUP BY ALL

-- One row per value of each valid call.
SELECT call_id, (n - 1)::INT AS position, metric,
    coalesce(to_json(map_from_entries(list_sort(map_entries(tags))))::VARCHAR, '{}') AS series_key,
    make_timestamp(1000 * CASE
        WHEN len(timestamps) = 0 THEN epoch_us(called_at) // 1000
        WHEN abs(timestamps[n]) >= 1e10 THEN timestamps[n]
        ELSE timestamps[n] * 1000
    END) AS ts,
    trim(vals[n])::DOUBLE AS value
FROM (SELECT *, generate_subscripts(vals, 1) AS n FROM calls WHERE reason IS NULL)

WITH cells AS (
    SELECT *, unnest(['rpm', 'flow', 'pressure', 'power_kw']) AS measure,
        unnest([rpm::DOUBLE, flow, pressure, power_kw::DOUBLE]) AS cell
    FROM pump_readings
)
SELECT 'pump.' || measure AS metric,
    json_merge_patch('{}', json_object('pump', pump, 'site', site))::VARCHAR AS series_key,
    make_timestamp(epoch_us(taken_at) // 1000 * 1000) AS ts,
    arg_max(cell, reading_id) AS value
FROM cells WHERE taken_at IS NOT NULL AND cell IS NOT NULL
GROUP BY ALL

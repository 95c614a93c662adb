-- uses: meter_records
SELECT 'meter.' || measure AS metric,
    json_merge_patch('{}', json_object('meter', meter, 'site', site))::VARCHAR AS series_key,
    taken_at AS ts, max(value) AS value
FROM (UNPIVOT meter_records ON kwh, volts INTO NAME measure VALUE value)
WHERE taken_at IS NOT NULL
GROUP BY ALL

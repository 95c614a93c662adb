-- uses: writes, settled, calls, call_writes, call_points
SELECT metric, series_key, ts, coalesce(called.value, stored.value) AS value,
    CASE
        WHEN write_id IS NULL THEN 'inserted'
        WHEN called.value IS NULL OR called.value = stored.value THEN 'kept'
        ELSE 'updated'
    END AS action
FROM settled AS stored FULL JOIN call_points AS called USING (metric, series_key, ts)

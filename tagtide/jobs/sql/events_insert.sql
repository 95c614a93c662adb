SELECT event_type AS metric,
    coalesce('{"user":"' || user_id || '"}', '{}') AS series_key,
    make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts,
    first(value ORDER BY event_id DESC, value DESC) AS value
FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY ALL

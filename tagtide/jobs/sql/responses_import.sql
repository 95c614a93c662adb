-- uses: response_entries
SELECT metric, series_key, ts, first(value ORDER BY response_id DESC, value DESC) AS value
FROM response_entries GROUP BY ALL

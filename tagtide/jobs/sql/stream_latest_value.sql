-- uses: writes
SELECT metric, series_key, ts, value, write_id, ts < '2024-03-09 12:00:00' AS stale
FROM writes
QUALIFY row_number() OVER (PARTITION BY metric, series_key ORDER BY ts DESC, write_id DESC) = 1

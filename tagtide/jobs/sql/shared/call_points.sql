-- The points that the valid calls leave.
SELECT metric, series_key, ts, value FROM call_writes
QUALIFY row_number() OVER (
    PARTITION BY metric, series_key, ts ORDER BY call_id DESC, position DESC) = 1

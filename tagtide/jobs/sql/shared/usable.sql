-- The latest write per series and time, where its value is finite.
SELECT * FROM writes
QUALIFY row_number() OVER (PARTITION BY metric, series_key, ts ORDER BY write_id DESC) = 1
    AND isfinite(value)

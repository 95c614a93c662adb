-- The latest write per series and time.
SELECT * FROM writes
QUALIFY row_number() OVER (PARTITION BY metric, series_key, ts ORDER BY write_id DESC) = 1

-- uses: writes
WITH accepted AS (
    SELECT * FROM writes WHERE isfinite(value)
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY metric, series_key ORDER BY write_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), rates AS (
    SELECT *, (value - lag(value) OVER series) / epoch(ts - lag(ts) OVER series) AS rate
    FROM accepted WINDOW series AS (PARTITION BY metric, series_key ORDER BY write_id)
)
SELECT metric, series_key, ts, rate AS value FROM rates WHERE rate IS NOT NULL

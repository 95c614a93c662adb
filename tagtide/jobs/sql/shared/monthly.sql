-- The monthly series; of repeated cells, the largest.
SELECT metric, name, ts, max(value) AS value FROM period_cells WHERE is_month GROUP BY ALL

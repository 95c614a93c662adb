-- uses: period_cells
SELECT metric, name, ts, max(value) AS value FROM period_cells GROUP BY ALL

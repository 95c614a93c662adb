-- uses: period_cells, monthly
SELECT metric, name, ts, value, prior_value, value - prior_value AS delta,
    100 * delta / nullif(abs(prior_value), 0) AS delta_pct
FROM monthly LEFT JOIN (
    SELECT metric, name, ts + INTERVAL 1 YEAR AS ts, value AS prior_value FROM monthly
) USING (metric, name, ts)

-- uses: period_cells, monthly
SELECT metric, name, unit, date_trunc(unit, ts) AS ts, count(*)::INT AS n_months,
    sum(value) AS sum_value, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT *, unnest(['quarter', 'year']) AS unit FROM monthly)
GROUP BY ALL

-- uses: writes, usable
WITH powers AS (SELECT pow(2, range) AS power FROM range(-1074, 1024))
SELECT metric, date_trunc('hour', ts) AS ts, coalesce(sign(value) * power, 0) AS bound,
    count(*) AS n_points
FROM usable ASOF LEFT JOIN powers ON abs(value) >= power
GROUP BY 1, 2, 3

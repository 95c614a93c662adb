SELECT (row_number() OVER (ORDER BY name))::INT AS pos, name
FROM (SELECT DISTINCT metric AS name FROM points WHERE starts_with(metric, 'app.'))
QUALIFY pos <= 9999

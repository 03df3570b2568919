SELECT *, IF(ecuacion_raw IS NULL, 'missing_equation', 'ok') AS parse_status
FROM {{project_equations}}

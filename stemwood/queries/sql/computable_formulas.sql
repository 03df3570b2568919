SELECT ecuacion_raw, program, min(equation_application_id) AS formula_id
FROM {{checked_applications}} WHERE status = 'ok' GROUP BY ALL

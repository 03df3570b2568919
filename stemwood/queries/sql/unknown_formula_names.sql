SELECT name, count(DISTINCT equation_application_id) AS n_applications,
    count(DISTINCT ecuacion_raw) AS n_formulas, min(equation_application_id) AS example_id
FROM (SELECT *, unnest(tokens) AS name FROM {{checked_applications}})
WHERE regexp_matches(name, '^[\pL_]')
    AND name NOT IN ('diam', 'alt', 'exp', 'ln', 'sqrt', 'abs', 'pow')
GROUP BY name

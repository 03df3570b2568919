SELECT equation_application_id, form, IF(isfinite(COLUMNS('coef_')), COLUMNS('coef_'), NULL)
FROM (
    SELECT equation_application_id, IF(shape LIKE 'exp%', 'log', 'power') AS form,
        IF(form = 'log', exp(IF(shape LIKE 'exp(-%', -1, 1) * coefficients[1]), coefficients[1])
            AS coef_a,
        coefficients[2] AS coef_b, coefficients[3] AS coef_c
    FROM {{formula_shapes}}
    WHERE shape IN (
        '#*pow(diam,#)*pow(alt,#)', 'exp(-#+#*ln(diam)+#*ln(alt))', 'exp(#+#*ln(diam)+#*ln(alt))'
    )
)

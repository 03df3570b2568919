WITH cells AS (
    SELECT DISTINCT ecuacion_raw, diam, alt
    FROM equation_application, range(10, 101, 10) AS d(diam), range(5, 41, 5) AS h(alt)
    WHERE {{sizes_in_range}}
)
SELECT formula_id, diam::INTEGER AS diam_cm, alt::INTEGER AS alt_m, {{program_value}} AS volume_m3
FROM {{computable_formulas}} JOIN cells USING (ecuacion_raw)

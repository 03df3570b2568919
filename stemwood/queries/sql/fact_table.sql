-- The rows of `applications` in the columns of the published fact table.
SELECT equation_application_id, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
    nivel_asignacion, nivel_asignacion_desc, clave_ecuacion, fuente_clave, fuente_referencia,
    ecuacion_raw, ecuacion_normalizada, dbh_range_cm_raw, dbh_min_cm, dbh_max_cm,
    height_range_m_raw, alt_min_m, alt_max_m, response_variable, parse_status, parse_notes,
    coalesce(ecuacion_numpy, {{numpy_value}}) AS ecuacion_numpy
FROM (SELECT *, ecuacion_normalizada AS value FROM applications)

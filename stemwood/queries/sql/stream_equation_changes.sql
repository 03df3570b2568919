SELECT equation_application_id, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
    nivel_asignacion, clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw,
    height_range_m_raw, ecuacion_normalizada, dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m,
    parse_status, change_id AS last_change_id
FROM {{equation_versions}}
WHERE valid_to IS NULL

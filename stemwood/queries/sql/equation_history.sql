SELECT equation_application_id, version_no, change_id, valid_from, valid_to, estado, clave_umafor,
    cveecon4, nombrecientifico_apg_raw, nivel_asignacion, clave_ecuacion, ecuacion_raw,
    fuente_clave, dbh_range_cm_raw, height_range_m_raw
FROM {{equation_versions}}

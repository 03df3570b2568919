WITH exported AS (
    SELECT equation_application_id, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
        nivel_asignacion, clave_ecuacion, ecuacion_raw, fuente_clave, dbh_range_cm_raw,
        height_range_m_raw, response_variable, ecuacion_normalizada, ecuacion_numpy,
        dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m,
        parse_status, parse_notes, nivel_asignacion_desc, fuente_referencia
    FROM {{publish_catalog}}
)
SELECT equation_application_id, nullif(COLUMNS('estado|umafor|cveecon4|nombre'), ''),
    nivel_asignacion, nullif(COLUMNS('ecuacion|fuente_clave|range|response'), ''),
    IF(isfinite(COLUMNS('_min_|_max_')), COLUMNS('_min_|_max_'), NULL),
    nullif(COLUMNS('parse|desc|referencia'), '')
FROM exported

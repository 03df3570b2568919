-- The distinct upserts and deletes, cleaned like sheet rows.
WITH equations AS (
    SELECT change_id, equation_application_id, change_kind, changed_at, c[1] AS estado,
        c[2] AS clave_umafor, c[3] AS cveecon4, c[4] AS nombrecientifico_apg_raw,
        {{level_in_value}} AS nivel_asignacion, c[5] AS clave_ecuacion, c[6] AS ecuacion_raw,
        c[7] AS fuente_clave, c[8] AS dbh_range_cm_raw, c[9] AS height_range_m_raw
    FROM (
        SELECT DISTINCT *, nivel_asignacion AS value, list_transform([
            estado, clave_umafor, cveecon4, nombrecientifico_apg_raw, clave_ecuacion, ecuacion_raw,
            fuente_clave, dbh_range_cm_raw, height_range_m_raw
        ], lambda value: nullif({{squished_value}}, '')) AS c
        FROM equation_changes
        WHERE change_kind IN ('upsert', 'delete')
    )
)
SELECT * FROM {{completed_equations}}

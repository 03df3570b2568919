WITH examined AS (
    SELECT e.*, typed.nivel_asignacion AS value
    FROM {{completed_sheet_rows}} AS e JOIN {{squish_strings}} AS typed USING (source_file, row_idx)
)
SELECT source_file, row_idx, 'level_unparsed' AS problem, value AS cell_text
FROM examined WHERE value IS NOT NULL AND nivel_asignacion IS NULL
UNION ALL
SELECT source_file, row_idx, 'level_truncated', value
FROM examined WHERE nivel_asignacion <> {{number_in_value}}
UNION ALL
SELECT source_file, row_idx, 'dbh_unparsed', dbh_range_cm_raw FROM examined
WHERE dbh_range_cm_raw NOT IN ('NA', 'N/A', 'na', 'n/a') AND dbh_min_cm + dbh_max_cm IS NULL
UNION ALL
SELECT source_file, row_idx, 'height_unparsed', height_range_m_raw FROM examined
WHERE height_range_m_raw NOT IN ('NA', 'N/A', 'na', 'n/a') AND alt_min_m + alt_max_m IS NULL
UNION ALL
SELECT source_file, row_idx, 'row_dropped', coalesce(nombrecientifico_apg_raw, value,
    clave_ecuacion, fuente_clave, dbh_range_cm_raw, height_range_m_raw) AS leftmost
FROM examined
WHERE coalesce(estado, clave_umafor, cveecon4, ecuacion_raw) IS NULL AND leftmost IS NOT NULL

WITH tabs AS (
    SELECT source_file, list(DISTINCT sheet) AS sheets,
        bool_or(sheet = 'Ecuaciones_asignadas' AND row_idx > 2) AS has_data
    FROM sheet_rows GROUP BY source_file
)
SELECT source_file, CASE
    WHEN NOT list_has_all(sheets, ['Ecuaciones_asignadas', 'NivelesdeAsignación', 'Referencias'])
        THEN 'missing_sheet'
    WHEN level_position IS NULL THEN 'level_column'
    WHEN description_position IS NULL THEN 'description_column'
    WHEN has_text IS NOT TRUE THEN 'numeric_descriptions'
    WHEN source_position IS NULL OR reference_position IS NULL THEN 'reference_columns'
    WHEN NOT has_data THEN 'too_few_rows'
    WHEN source_file IN (SELECT source_file FROM {{reconstruct_headers}} WHERE header IS NULL)
        THEN 'bad_headers'
    ELSE 'ok'
END AS status
FROM tabs JOIN {{detect_lookup_columns}} USING (source_file)
LEFT JOIN {{check_descriptions}} USING (source_file)

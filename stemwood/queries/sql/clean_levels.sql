SELECT source_file, row_idx, {{level_in_value}} AS nivel_asignacion, nivel_asignacion_desc
FROM (
    SELECT *, cells[level_position] AS value, cells[description_position] AS nivel_asignacion_desc
    FROM {{tidy_sheet_rows}} JOIN {{detect_lookup_columns}} USING (source_file)
    WHERE sheet = 'NivelesdeAsignación' AND row_idx > 2 AND description_position IS NOT NULL
)
WHERE nivel_asignacion IS NOT NULL

SELECT source_file, row_idx, cells[source_position] AS fuente_clave,
    cells[reference_position] AS fuente_referencia
FROM {{tidy_sheet_rows}} JOIN {{detect_lookup_columns}} USING (source_file)
WHERE sheet = 'Referencias' AND row_idx > 1 AND reference_position IS NOT NULL
    AND fuente_clave IS NOT NULL

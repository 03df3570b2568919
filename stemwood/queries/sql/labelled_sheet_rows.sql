SELECT e.*, nivel_asignacion_desc, fuente_referencia
FROM {{completed_sheet_rows}} AS e
JOIN {{valid_workbooks}} USING (source_file)
LEFT JOIN {{clean_levels}} USING (source_file, nivel_asignacion)
LEFT JOIN {{clean_references}} USING (source_file, fuente_clave)

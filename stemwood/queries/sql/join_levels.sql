SELECT source_file, e.row_idx, nivel_asignacion, nivel_asignacion_desc
FROM {{project_equations}} AS e LEFT JOIN {{clean_levels}} USING (source_file, nivel_asignacion)

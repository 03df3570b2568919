SELECT source_file, e.row_idx, fuente_clave, fuente_referencia
FROM {{project_equations}} AS e LEFT JOIN {{clean_references}} USING (source_file, fuente_clave)

SELECT source_file, 'levels' AS lookup, nivel_asignacion::VARCHAR AS key_value,
    nivel_asignacion_desc AS label
FROM {{clean_levels}}
UNION ALL
SELECT source_file, 'references', fuente_clave, fuente_referencia FROM {{clean_references}}

SELECT source_file, row_idx, unnest(['levels', 'references']) AS lookup,
    unnest([nivel_asignacion::VARCHAR, fuente_clave]) AS key_value
FROM {{project_equations}}

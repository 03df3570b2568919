-- The null and repeated primary keys of `facts`, `levels`, `sources` and `metadata`.
SELECT table_name, column_name, key_value,
    IF(key_value IS NULL, 'null_key', 'duplicate_key') AS violation, count(*) AS n_rows
FROM (
    SELECT 'equation_application', 'equation_application_id', equation_application_id::VARCHAR
    FROM facts
    UNION ALL SELECT 'assignment_level', 'nivel_asignacion', nivel_asignacion::VARCHAR FROM levels
    UNION ALL SELECT 'source_reference', 'fuente_clave', fuente_clave FROM sources
    UNION ALL SELECT 'db_meta', 'key', key FROM metadata
) AS keys(table_name, column_name, key_value)
GROUP BY ALL
HAVING n_rows > 1 OR key_value IS NULL

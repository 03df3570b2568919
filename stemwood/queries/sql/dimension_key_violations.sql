SELECT table_name, key_value, IF(key_value IS NULL, 'null_key', 'duplicate_key') AS violation,
    count(DISTINCT [label]) AS n_labels, count(*) AS n_records
FROM (
    SELECT unnest(['assignment_level', 'source_reference']) AS table_name,
        unnest([nivel_asignacion::VARCHAR, fuente_clave]) AS key_value,
        unnest([nivel_asignacion_desc, fuente_referencia]) AS label
    FROM {{read_staging_csv}}
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR n_labels > 1

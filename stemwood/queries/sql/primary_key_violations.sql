WITH facts AS (FROM equation_application),
    levels AS (SELECT DISTINCT nivel_asignacion, nivel_asignacion_desc FROM facts),
    sources AS (SELECT DISTINCT fuente_clave, fuente_referencia FROM facts),
    metadata AS (SELECT unnest(['built_at', 'csv_path', 'n_equation_application']) AS key)
SELECT * FROM {{declared_key_findings}}

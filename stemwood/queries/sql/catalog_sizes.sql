-- The row counts of a catalog whose fact table is `facts`.
SELECT 'equation_application' AS table_name, count(*) AS n_rows FROM facts
UNION ALL
SELECT 'assignment_level', count(DISTINCT (nivel_asignacion, nivel_asignacion_desc))
FROM facts WHERE nivel_asignacion IS NOT NULL
UNION ALL
SELECT 'source_reference', count(DISTINCT (fuente_clave, fuente_referencia))
FROM facts WHERE fuente_clave IS NOT NULL
UNION ALL
SELECT 'db_meta', 3

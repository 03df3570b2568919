-- Everything that is wrong with the catalog made of `facts`, `levels`, `sources` and `metadata`.
SELECT * EXCLUDE (column_name, key_value, n_rows), key_value, n_rows FROM {{declared_key_findings}}
UNION ALL
SELECT 'equation_application', violation, equation_application_id::VARCHAR, count(*)
FROM (
    SELECT equation_application_id, unnest([
        IF(nivel_asignacion IS NOT NULL AND NOT EXISTS (
            FROM levels WHERE levels.nivel_asignacion = fact.nivel_asignacion
        ), 'orphan_level', NULL),
        IF(fuente_clave IS NOT NULL AND NOT EXISTS (
            FROM sources WHERE sources.fuente_clave = fact.fuente_clave
        ), 'orphan_source', NULL),
        IF(ecuacion_normalizada IS DISTINCT FROM formula, 'stale_formula', NULL),
        IF([dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m] IS DISTINCT FROM bounds,
            'stale_bounds', NULL)
    ]) AS violation
    FROM (
        SELECT *, nullif({{normalized_value}}, '') AS formula,
            flatten(list_transform(
                [dbh_range_cm_raw, height_range_m_raw], lambda value: {{bounds_in_value}}
            )) AS bounds
        FROM (SELECT *, ecuacion_raw AS value FROM facts)
    ) AS fact
)
WHERE violation IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'db_meta', 'wrong_count', key, count(*)
FROM metadata
WHERE key = 'n_equation_application' AND value IS DISTINCT FROM (SELECT count(*)::VARCHAR FROM facts)
GROUP BY ALL

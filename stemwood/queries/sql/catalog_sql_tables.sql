WITH staged AS {{read_staging_csv}},
facts AS (
    SELECT 'published' AS stage, * FROM equation_application
    UNION ALL BY NAME SELECT 'merged' AS stage, * FROM {{merge_equation_changes}}
    UNION ALL BY NAME SELECT 'rebuilt' AS stage, * FROM staged
)
SELECT stage, estado, count(*) AS n_applications,
    count(DISTINCT nombrecientifico_apg_raw) AS n_taxa,
    count(DISTINCT ecuacion_raw) AS n_formulas,
    count(*) FILTER (EXISTS (
        FROM facts AS other
        WHERE (other.stage = 'rebuilt') = (facts.stage = 'rebuilt')
            AND other.nivel_asignacion = facts.nivel_asignacion
            AND other.nivel_asignacion_desc IS NOT NULL
    )) AS n_with_level,
    count(*) FILTER (EXISTS (
        FROM facts AS other
        WHERE (other.stage = 'rebuilt') = (facts.stage = 'rebuilt')
            AND other.fuente_clave = facts.fuente_clave
            AND other.fuente_referencia IS NOT NULL
    )) AS n_with_reference,
    (sum(count(*)) OVER (PARTITION BY stage))::BIGINT AS recorded_rows
FROM facts
GROUP BY stage, estado

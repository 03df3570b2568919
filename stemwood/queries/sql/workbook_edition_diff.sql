WITH editions AS (
    SELECT source_file, lag(source_file) OVER (
        PARTITION BY regexp_extract(source_file, '(?s)^(.*)/', 1) ORDER BY source_file
    ) AS previous_file
    FROM {{valid_workbooks}}
    QUALIFY previous_file IS NOT NULL
), contents AS (
    SELECT source_file AS edition, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
        list_sort(list(to_json([nivel_asignacion::VARCHAR, clave_ecuacion, ecuacion_raw,
            fuente_clave, dbh_range_cm_raw, height_range_m_raw])::VARCHAR)) AS content
    FROM {{drop_blank_rows}}
    GROUP BY ALL
), compared AS (
    SELECT source_file, previous_file, estado, clave_umafor, cveecon4, nombrecientifico_apg_raw,
        coalesce(any_value(content) FILTER (edition = previous_file), []) AS earlier,
        coalesce(any_value(content) FILTER (edition = source_file), []) AS later
    FROM editions JOIN contents ON edition IN (source_file, previous_file)
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
    CASE WHEN earlier = [] THEN 'added' WHEN later = [] THEN 'removed' ELSE 'changed' END
        AS difference,
    len(earlier) AS n_before, len(later) AS n_after
FROM compared
WHERE earlier <> later

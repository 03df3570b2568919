WITH sheets AS (
    SELECT source_file, max(row_idx) > 2 AS has_data,
        any_value(cells) FILTER (row_idx = 1) AS upper_row,
        any_value(cells) FILTER (row_idx = 2) AS lower_row,
        greatest(10, max(list_max(list_transform(cells, lambda c, i: IF(c IS NULL, 0, i)))))
            AS width
    FROM {{tidy_sheet_rows}}
    WHERE sheet = 'Ecuaciones_asignadas'
    GROUP BY source_file
), headers AS (
    SELECT source_file, has_data, p::INTEGER AS position,
        CASE WHEN p <= 8 THEN upper_row[p] WHEN p <= 10 THEN lower_row[p] END AS header
    FROM sheets, unnest(range(1, width + 1)) AS positions(p)
)
SELECT source_file, position, header,
    ['estado', 'clave_umafor', 'cveecon4', 'nombrecientifico_apg_raw', 'nivel_asignacion',
        'clave_ecuacion', 'ecuacion_raw', 'fuente_clave', 'dbh_range_cm_raw', 'height_range_m_raw'
    ][position] AS column_name,
    has_data AND bool_and(header IS NOT NULL) OVER (PARTITION BY source_file) AS usable
FROM headers

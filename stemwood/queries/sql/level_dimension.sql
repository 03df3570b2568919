SELECT row_number() OVER (ORDER BY nivel_asignacion, nivel_asignacion_desc) AS sort_position, *
FROM (SELECT DISTINCT nivel_asignacion, nivel_asignacion_desc FROM {{read_staging_csv}})

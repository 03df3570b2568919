SELECT row_number() OVER (ORDER BY fuente_clave, fuente_referencia) AS sort_position, *
FROM (SELECT DISTINCT fuente_clave, fuente_referencia FROM {{read_staging_csv}})

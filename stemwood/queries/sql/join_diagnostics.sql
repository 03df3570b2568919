SELECT source_file, count(*) AS n_joined,
    count(*) - count(fuente_referencia) AS n_missing_reference,
    count(*) - count(nivel_asignacion_desc) AS n_missing_level,
    count(coalesce(estado, clave_umafor, cveecon4, ecuacion_raw)) AS n_written
FROM {{labelled_sheet_rows}}
GROUP BY source_file

SELECT CASE grouping(estado, clave_umafor, cveecon4)
        WHEN 0 THEN 'place' WHEN 1 THEN 'unit' WHEN 3 THEN 'state' ELSE 'all' END AS scope,
    estado, clave_umafor, cveecon4, count(*) AS n_applications,
    count(*) FILTER (status = 'ok') AS n_computable,
    count(DISTINCT nombrecientifico_apg_raw) AS n_taxa,
    count(DISTINCT ecuacion_normalizada) AS n_formulas, count(DISTINCT fuente_clave) AS n_sources
FROM {{checked_applications}}
GROUP BY ROLLUP (estado, clave_umafor, cveecon4)

SELECT clave_ecuacion, ecuacion_normalizada, count(*) AS n_applications,
    count(DISTINCT fuente_clave) AS n_sources,
    row_number() OVER (PARTITION BY clave_ecuacion ORDER BY count(*) DESC, ecuacion_normalizada) = 1
        AS prevailing
FROM equation_application
WHERE clave_ecuacion IS NOT NULL AND ecuacion_normalizada IS NOT NULL
GROUP BY clave_ecuacion, ecuacion_normalizada
QUALIFY count(*) OVER (PARTITION BY clave_ecuacion) > 1

SELECT estado, clave_umafor, cveecon4, taxon,
    IF(bool_or(status = 'no_equation'), 'no_equation', 'not_computable') AS reason,
    count(DISTINCT measurement_id) AS n_measurements, count(DISTINCT plot_id) AS n_plots
FROM {{measurement_pairs}}
WHERE plot_known AND taxon IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(status IN ('ok', 'undefined'))

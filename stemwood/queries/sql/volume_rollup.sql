SELECT survey_year,
    CASE grouping(estado, clave_umafor) WHEN 0 THEN 'unit' WHEN 1 THEN 'state' ELSE 'all' END
        AS scope,
    estado, clave_umafor, count(*) AS n_trees, count(*) - count(volume_m3) AS n_without_volume,
    count(DISTINCT plot_id) AS n_plots, coalesce(sum(volume_m3), 0) AS volume_m3,
    coalesce(sum(volume_m3) FILTER (NOT in_range), 0) AS extrapolated_m3
FROM {{build_tree_inventory}}
GROUP BY survey_year, ROLLUP (estado, clave_umafor)

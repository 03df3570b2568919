SELECT plot_id, survey_year, count(*) AS n_trees, count(volume_m3) AS n_with_volume,
    sum(volume_m3) AS volume_m3, sum(volume_m3) / area AS volume_m3_ha, count(*) / area AS trees_ha,
    sum(pi() / 4 * (diam / 100) ** 2) / area AS basal_area_m2_ha
FROM {{build_tree_inventory}} JOIN (
    SELECT plot_id, IF(isfinite(area_ha) AND area_ha > 0, area_ha, NULL) AS area FROM plots
) USING (plot_id)
GROUP BY plot_id, survey_year, area

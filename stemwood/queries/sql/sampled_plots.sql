SELECT estado, survey_year, plot_id, volume_m3 AS v, area_ha AS a
FROM {{plot_volume_per_hectare}} JOIN plots USING (plot_id)
WHERE volume_m3_ha IS NOT NULL

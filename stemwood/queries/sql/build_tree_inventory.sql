SELECT tree_id, year(survey_day)::INTEGER AS survey_year, measurement_id, measured_at, plot_id,
    estado, clave_umafor, taxon, diam, alt, equation_application_id, volume_m3, in_range
FROM {{measured_volumes}} ANTI JOIN {{validate_measurements}} USING (measurement_id)
QUALIFY row_number() OVER (
    PARTITION BY tree_id, survey_year ORDER BY measured_at DESC, measurement_id DESC
) = 1

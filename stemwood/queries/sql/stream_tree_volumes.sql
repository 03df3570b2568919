SELECT measurement_id, tree_id, plot_id, measured_at, equation_application_id, volume_m3, in_range
FROM {{measured_volumes}} ANTI JOIN {{validate_measurements}} USING (measurement_id)

SELECT measurement_id, equation_application_id, status, volume_m3, in_range
FROM {{measurement_pairs}}

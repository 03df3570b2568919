SELECT measurement_id, equation_application_id, volume_m3, in_range, n_candidates
FROM {{measured_volumes}}

SELECT sample_id, equation_application_id, status, volume_m3, measured_volume_m3
FROM {{felled_tree_pairs}}

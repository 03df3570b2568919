SELECT clave_ecuacion, count(*) AS n_pairs, count(DISTINCT sample_id) AS n_trees,
    avg(volume_m3 - measured_volume_m3) AS bias_m3,
    sqrt(avg((volume_m3 - measured_volume_m3) ** 2)) AS rmse_m3,
    IF(sum(volume_m3) > 0, sum(measured_volume_m3) / sum(volume_m3), NULL) AS calibration_factor
FROM {{felled_tree_pairs}} SEMI JOIN {{usable_samples}} USING (sample_id)
WHERE status = 'ok'
GROUP BY clave_ecuacion

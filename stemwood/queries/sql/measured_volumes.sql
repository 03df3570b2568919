-- The located measurements with their chosen equation and volume.
WITH trees AS {{located_measurements}}, equations AS {{checked_applications}}
SELECT trees.*, equation_application_id, volume_m3, in_range,
    coalesce(n_candidates, 0) AS n_candidates
FROM trees LEFT JOIN {{chosen_pairs}} USING (measurement_id)

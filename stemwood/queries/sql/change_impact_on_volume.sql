WITH corrected AS (
    WITH trees AS {{located_measurements}}, catalog AS {{merge_equation_changes}},
        equations AS {{checked_catalog}}
    SELECT measurement_id, equation_application_id AS id_after, volume_m3 AS volume_after
    FROM {{chosen_pairs}}
)
SELECT estado, count(*) AS n_measurements,
    count(volume_after) FILTER (volume_m3 IS NULL) AS n_gained,
    count(volume_m3) FILTER (volume_after IS NULL) AS n_lost,
    count(*) FILTER (equation_application_id <> id_after) AS n_switched,
    coalesce(sum(volume_m3), 0) AS volume_before_m3, coalesce(sum(volume_after), 0) volume_after_m3
FROM {{measured_volumes}} LEFT JOIN corrected USING (measurement_id)
WHERE plot_known
GROUP BY estado

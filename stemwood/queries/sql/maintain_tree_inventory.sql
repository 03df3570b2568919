WITH trees AS (
    SELECT *, year(survey_day)::INTEGER AS survey_year
    FROM {{located_measurements}} ANTI JOIN {{validate_measurements}} USING (measurement_id)
    QUALIFY row_number() OVER (
        PARTITION BY tree_id, survey_year ORDER BY measured_at DESC, measurement_id DESC
    ) = 1
), catalog AS {{stream_equation_changes}}, equations AS {{checked_catalog}}
SELECT tree_id, survey_year, measurement_id, measured_at, plot_id, estado, clave_umafor, taxon, diam,
    alt, equation_application_id, volume_m3, in_range, last_change_id
FROM trees LEFT JOIN (
    SELECT measurement_id, equation_application_id, volume_m3, in_range, last_change_id
    FROM {{chosen_pairs}}
) USING (measurement_id)

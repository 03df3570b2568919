WITH trees AS (FROM {{located_measurements}} WHERE measured_at IS NOT NULL),
    catalog AS {{equation_versions}}, equations AS {{checked_catalog}},
chosen AS (
    SELECT * FROM {{tree_equation_pairs}}
    WHERE volume_m3 > 0 AND (valid_from IS NULL OR valid_from <= measured_at)
        AND (valid_to IS NULL OR valid_to > measured_at)
    QUALIFY row_number() OVER (
        PARTITION BY measurement_id ORDER BY in_range DESC, equation_application_id
    ) = 1
)
SELECT measurement_id, equation_application_id, version_no, volume_m3
FROM trees LEFT JOIN chosen USING (measurement_id)

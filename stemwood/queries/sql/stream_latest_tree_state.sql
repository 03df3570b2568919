SELECT tree_id, measurement_id, measured_at, taxon, diam,
    last_value(IF(isfinite(alt) AND alt > 0, alt, NULL) IGNORE NULLS) OVER visits AS last_alt,
    count(*) OVER visits AS n_measurements
FROM (SELECT DISTINCT * FROM tree_measurements)
WHERE tree_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(diam) AND diam > 0
WINDOW visits AS (PARTITION BY tree_id ORDER BY measured_at, measurement_id)
QUALIFY lead(measurement_id) OVER visits IS NULL

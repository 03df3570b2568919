WITH lacking AS (
    SELECT * EXCLUDE (equation_application_id) FROM {{measured_volumes}} WHERE n_candidates = 0
), lenders AS (
    SELECT *, equation_application_id AS id FROM {{checked_applications}} WHERE status = 'ok'
), offers AS (
    SELECT measurement_id, diam, alt,
        (SELECT min(id) FROM lenders AS e
            WHERE e.taxon = t.taxon AND e.estado = t.estado AND e.clave_umafor = t.clave_umafor
        ) AS unit,
        (SELECT min(id) FROM lenders AS e WHERE e.taxon = t.taxon AND e.cveecon4 = t.cveecon4)
            AS region,
        (SELECT min(id) FROM lenders AS e WHERE e.taxon = t.taxon AND e.estado = t.estado) AS state,
        (SELECT min(id) FROM lenders AS e WHERE e.taxon = t.taxon) AS anywhere
    FROM lacking AS t
)
SELECT measurement_id, CASE
    WHEN unit IS NOT NULL THEN 'unit' WHEN region IS NOT NULL THEN 'ecoregion'
    WHEN state IS NOT NULL THEN 'state' WHEN anywhere IS NOT NULL THEN 'anywhere' ELSE 'none'
END AS scope, equation_application_id, nullif(greatest({{program_value}}, 0), 0) AS volume_m3
FROM offers LEFT JOIN lenders ON id = coalesce(unit, region, state, anywhere)

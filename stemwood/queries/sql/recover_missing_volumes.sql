WITH names AS (
    SELECT written_name AS taxon, accepted_name
    FROM {{match_taxon_spellings}} JOIN {{resolve_taxon_synonyms}} AS r ON r.taxon = listed_name
), mended AS (
    SELECT measurement_id, estado, clave_umafor, cveecon4, coalesce(accepted_name, taxon) AS taxon,
        diam, IF(isfinite(alt) AND alt > 0, alt, predicted_alt) AS alt
    FROM {{measured_volumes}}
    LEFT JOIN names USING (taxon) LEFT JOIN {{impute_missing_heights}} USING (measurement_id)
    WHERE n_candidates = 0 AND isfinite(diam) AND diam > 0
), trees AS (FROM mended), equations AS {{checked_applications}}
SELECT measurement_id, trees.taxon AS used_taxon, trees.alt AS used_alt, equation_application_id,
    volume_m3
FROM trees LEFT JOIN {{chosen_pairs}} USING (measurement_id)

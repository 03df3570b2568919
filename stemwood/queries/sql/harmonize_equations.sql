WITH RECURSIVE used AS (
    SELECT *, min(equation_application_id) OVER (PARTITION BY ecuacion_raw) AS formula_id
    FROM {{checked_applications}}
    WHERE status <> 'missing_equation'
), links AS (
    SELECT unnest([first_id, second_id]) AS one, unnest([second_id, first_id]) AS other
    FROM {{equivalent_formulas}}
), reachable AS (
    SELECT formula_id, formula_id AS relative_id FROM used
    UNION
    SELECT formula_id, other FROM reachable JOIN links ON one = relative_id
), names AS (
    SELECT written_name AS taxon, accepted_name
    FROM {{match_taxon_spellings}} JOIN {{resolve_taxon_synonyms}} AS r ON r.taxon = listed_name
), members AS (
    SELECT used.*, publication_key, class_id, coalesce(accepted_name, taxon) AS used_taxon,
        count(*) OVER (PARTITION BY coalesce(accepted_name, taxon), formula_id) AS n_same_text
    FROM used
    JOIN (SELECT formula_id, min(relative_id) AS class_id FROM reachable GROUP BY ALL)
        USING (formula_id)
    LEFT JOIN names USING (taxon)
    LEFT JOIN {{source_usage}} USING (fuente_clave)
)
SELECT min(equation_application_id) AS equation_id, used_taxon AS taxon,
    first(ecuacion_raw ORDER BY n_same_text DESC, ecuacion_raw) AS ecuacion_raw,
    first(status ORDER BY n_same_text DESC, members.ecuacion_raw) AS status,
    count(*) AS n_applications, count(DISTINCT formula_id) AS n_spellings,
    count(DISTINCT (estado, clave_umafor, cveecon4)) AS n_places,
    list_sort(list_distinct(list(publication_key))) AS publication_keys
FROM members
GROUP BY used_taxon, class_id

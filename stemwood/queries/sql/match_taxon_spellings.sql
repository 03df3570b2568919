-- DuckDB measures edits in bytes, which equals code points for Latin names without their accents.
WITH written AS (
    SELECT value AS written_name, strip_accents(lower({{squished_value}})) AS folded,
        count(DISTINCT measurement_id) AS n_measurements
    FROM (
        SELECT taxon AS value, measurement_id FROM tree_measurements
        UNION ALL SELECT nombrecientifico_apg_raw, NULL FROM equation_application
    )
    WHERE value IS NOT NULL
    GROUP BY value
), listed AS (
    SELECT value AS listed_name, strip_accents(lower({{squished_value}})) AS folded
    FROM (SELECT taxon AS value FROM taxon_names)
), nearest AS (
    SELECT written_name, listed_name, levenshtein(written.folded, listed.folded)::INTEGER distance
    FROM written JOIN listed ON abs(length(written.folded) - length(listed.folded)) <= 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY written_name ORDER BY distance, listed_name <> written_name, listed_name
    ) = 1
)
SELECT written_name, listed_name, distance, n_measurements
FROM written LEFT JOIN nearest USING (written_name)

WITH RECURSIVE walks AS (
    SELECT taxon AS origin, [taxon] AS visited FROM taxon_names
    UNION ALL
    SELECT origin, visited || [replaced_by] FROM walks JOIN taxon_names ON taxon = visited[-1]
    WHERE NOT list_contains(visited, replaced_by)
), ends AS (
    SELECT origin, visited[-1] AS reached, len(visited)::INTEGER - 1 AS n, CASE
        WHEN taxon IS NULL THEN 'dangling' WHEN replaced_by IS NOT NULL THEN 'loop'
        WHEN n = 0 THEN 'accepted' ELSE 'synonym'
    END AS status
    FROM walks LEFT JOIN taxon_names ON taxon = visited[-1]
    QUALIFY n = max(n) OVER (PARTITION BY origin)
)
SELECT origin AS taxon, status, IF(status IN ('accepted', 'synonym'), reached, NULL) accepted_name,
    IF(status IN ('accepted', 'synonym'), n, NULL) AS n_steps,
    (SELECT count(DISTINCT measurement_id) FROM tree_measurements AS m WHERE m.taxon = origin)
        AS n_measurements
FROM ends

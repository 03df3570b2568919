-- For each of the `trees` with a candidate among the `equations`, the pair that it gets.
SELECT *, count(*) OVER (PARTITION BY measurement_id) AS n_candidates
FROM {{tree_equation_pairs}}
WHERE volume_m3 > 0
QUALIFY row_number() OVER (
    PARTITION BY measurement_id ORDER BY in_range DESC, equation_application_id
) = 1

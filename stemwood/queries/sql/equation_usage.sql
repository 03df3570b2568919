WITH pairs AS (
    SELECT p.*, p.equation_application_id = c.equation_application_id AS is_chosen
    FROM {{measurement_pairs}} AS p JOIN {{choose_tree_equation}} AS c USING (measurement_id)
)
SELECT equation_application_id, count(measurement_id) AS n_matched,
    count(*) FILTER (NOT in_range) AS n_out_of_range,
    count(*) FILTER (status = 'undefined') AS n_undefined, count(*) FILTER (is_chosen) AS n_chosen,
    min(diam) FILTER (isfinite(diam) AND diam > 0) AS min_diam,
    max(diam) FILTER (isfinite(diam) AND diam > 0) AS max_diam
FROM equation_application LEFT JOIN pairs USING (equation_application_id)
GROUP BY equation_application_id

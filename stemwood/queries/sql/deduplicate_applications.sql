SELECT unnest(ids) AS equation_application_id, list_min(ids) AS kept_id, len(ids) AS n_copies
FROM (
    SELECT * EXCLUDE (equation_application_id), list(equation_application_id) AS ids
    FROM equation_application GROUP BY ALL
)

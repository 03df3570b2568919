SELECT * FROM {{build_tree_inventory}}
QUALIFY survey_year = max(survey_year) OVER (PARTITION BY tree_id)

SELECT * EXCLUDE (equation_application_id, ecuacion_numpy) FROM {{build_catalog}}

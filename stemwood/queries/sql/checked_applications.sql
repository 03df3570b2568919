WITH catalog AS (FROM equation_application) SELECT * FROM {{checked_catalog}}

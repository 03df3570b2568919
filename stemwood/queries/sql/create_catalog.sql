WITH facts AS (FROM equation_application) SELECT * FROM {{catalog_sizes}}

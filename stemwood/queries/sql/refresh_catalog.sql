SELECT table_name, earlier.n_rows AS n_rows_before, later.n_rows AS n_rows_after,
    IF(table_name = 'equation_application', later.n_rows, NULL) AS recorded_rows
FROM {{create_catalog}} AS earlier
JOIN (WITH facts AS {{read_staging_csv}} FROM {{catalog_sizes}}) AS later USING (table_name)

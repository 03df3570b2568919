SELECT value, count(*) AS n_cells,
    IF({{squished_value}} IN ('', 'NA', 'N/A', 'na', 'n/a'), NULL, {{squished_value}}) AS meaningful
FROM {{cell_values}} WHERE position IN (9, 10) GROUP BY value

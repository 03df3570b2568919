SELECT value, count(*) AS n_cells, lower({{squished_value}}) AS canonical
FROM {{cell_values}} WHERE position IN (1, 4) GROUP BY value

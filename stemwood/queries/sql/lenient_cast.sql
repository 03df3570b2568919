SELECT value, count(*) AS n_cells, {{number_in_value}} AS as_double, {{level_in_value}} AS as_int
FROM {{cell_values}} WHERE position = 5 GROUP BY value

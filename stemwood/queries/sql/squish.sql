SELECT value, count(*) AS n_cells, {{squished_value}} AS squished
FROM {{cell_values}} GROUP BY value

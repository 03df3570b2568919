SELECT *, {{normalized_value}} AS ecuacion_normalizada
FROM (SELECT value, count(*) AS n_cells FROM {{cell_values}} WHERE position = 7 GROUP BY ALL)

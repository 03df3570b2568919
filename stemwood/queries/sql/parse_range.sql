SELECT *, {{bounds_in_value}}[1] AS min, {{bounds_in_value}}[2] AS max
FROM (SELECT value, count(*) AS n_cells FROM {{cell_values}} WHERE position IN (9, 10) GROUP BY ALL)

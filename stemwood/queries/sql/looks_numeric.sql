SELECT value, count(*) AS n_cells,
    regexp_full_match({{squished_value}}, '\d+(\.\d+)?') AS is_numeric
FROM {{cell_values}} WHERE position IN (2, 3, 5) GROUP BY value

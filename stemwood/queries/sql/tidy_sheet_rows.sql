SELECT * REPLACE (list_transform(cells, lambda value: nullif({{squished_value}}, '')) AS cells)
FROM sheet_rows

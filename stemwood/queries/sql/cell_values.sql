-- Each of the ten cells of every equation row, as typed.
SELECT position, cells[position] AS value
FROM sheet_rows, range(1, 11) AS positions(position)
WHERE sheet = 'Ecuaciones_asignadas' AND row_idx > 2

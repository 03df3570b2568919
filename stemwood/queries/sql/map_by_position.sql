SELECT source_file, row_idx, cells[1] AS estado, cells[2] AS clave_umafor, cells[3] AS cveecon4,
    cells[4] AS nombrecientifico_apg_raw, cells[5] AS nivel_asignacion, cells[6] AS clave_ecuacion,
    cells[7] AS ecuacion_raw, cells[8] AS fuente_clave, cells[9] AS dbh_range_cm_raw,
    cells[10] AS height_range_m_raw
FROM sheet_rows
WHERE sheet = 'Ecuaciones_asignadas' AND row_idx > 2

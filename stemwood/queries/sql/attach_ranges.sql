SELECT source_file, row_idx, clave_ecuacion, dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m
FROM {{completed_sheet_rows}}

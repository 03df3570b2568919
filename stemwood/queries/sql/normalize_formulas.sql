SELECT source_file, row_idx, ecuacion_normalizada, ecuacion_numpy FROM {{completed_sheet_rows}}

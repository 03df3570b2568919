SELECT * FROM {{labelled_sheet_rows}}
WHERE coalesce(estado, clave_umafor, cveecon4, ecuacion_raw) IS NOT NULL

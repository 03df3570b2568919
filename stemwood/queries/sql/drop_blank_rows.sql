SELECT * FROM {{project_equations}}
WHERE coalesce(estado, clave_umafor, cveecon4, ecuacion_raw) IS NOT NULL

SELECT DISTINCT nivel_asignacion, nivel_asignacion_desc FROM equation_application ORDER BY ALL

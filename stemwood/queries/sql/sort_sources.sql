SELECT DISTINCT fuente_clave, fuente_referencia FROM equation_application ORDER BY ALL

WITH applications AS (SELECT *, NULL::VARCHAR AS ecuacion_numpy FROM equation_application)
SELECT * FROM {{fact_table}}

WITH applications AS (FROM {{assign_ids}} NATURAL JOIN {{read_staging_csv}})
SELECT * FROM {{fact_table}}

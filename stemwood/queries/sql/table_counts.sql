WITH valid AS {{valid_workbooks}}
SELECT 'levels' AS table_name, count(*) AS n_rows FROM {{clean_levels}} NATURAL JOIN valid
UNION ALL SELECT 'references', count(*) FROM {{clean_references}} NATURAL JOIN valid
UNION ALL SELECT 'equation_rows', count(*) FROM {{map_by_position}} NATURAL JOIN valid

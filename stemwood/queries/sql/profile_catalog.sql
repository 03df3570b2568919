WITH cells AS (
    SELECT *, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM equation_application)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_cell) - count(value) AS n_nulls, count(DISTINCT value) AS n_distinct,
    IF(column_type = 'VARCHAR', count(*) FILTER ({{squished_value}} = ''), NULL) AS n_blank,
    IF(column_type = 'VARCHAR', max(length(value))::INTEGER, NULL) AS max_length
FROM (DESCRIBE equation_application) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type

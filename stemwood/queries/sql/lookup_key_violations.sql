WITH repeated AS (
    SELECT source_file, lookup, key_value, count(*) AS n_entries,
        count(DISTINCT [label]) AS n_labels
    FROM {{listed_lookup_keys}} GROUP BY ALL HAVING count(*) > 1
)
SELECT repeated.*, count(row_idx) AS n_equation_rows
FROM repeated LEFT JOIN {{used_lookup_keys}} USING (source_file, lookup, key_value)
GROUP BY ALL

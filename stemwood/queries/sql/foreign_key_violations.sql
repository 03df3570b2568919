SELECT source_file, lookup, key_value, count(*) AS n_rows, min(row_idx) AS first_row_idx
FROM {{used_lookup_keys}} JOIN {{valid_workbooks}} USING (source_file)
ANTI JOIN {{listed_lookup_keys}} USING (source_file, lookup, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL

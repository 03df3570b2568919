SELECT source_file, sheet, row_idx, cells, coalesce(names, []) AS headers
FROM sheet_rows LEFT JOIN (
    SELECT source_file, sheet, list(column_name ORDER BY position) AS names
    FROM {{lookup_sheet_columns}}
    GROUP BY ALL
) USING (source_file, sheet)
WHERE sheet = 'Referencias' AND row_idx > 1 OR sheet = 'NivelesdeAsignación' AND row_idx > 2

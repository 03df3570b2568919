SELECT source_file, sheet, position, header, n_values, text_score
FROM {{lookup_sheet_columns}}
WHERE kept AND (header IS NOT NULL OR n_values > 0)

SELECT source_file, position, text_score,
    position IS NOT DISTINCT FROM description_position AS picked
FROM {{detect_columns}} JOIN {{detect_lookup_columns}} USING (source_file)
WHERE role = 'descriptions'

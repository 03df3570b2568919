SELECT source_file, role, position, header, text_score
FROM {{drop_empty_columns}} JOIN (VALUES
    ('assignment_levels', 'NivelesdeAsignación', 'nivel.*asign|asig.*nivel'),
    ('levels', 'NivelesdeAsignación', 'nivel'),
    ('descriptions', 'NivelesdeAsignación', 'descrip'),
    ('sources', 'Referencias', 'fuente'),
    ('citations', 'Referencias', 'refer')
) AS rules(role, sheet, pattern) USING (sheet)
WHERE regexp_matches(lower(header), pattern)

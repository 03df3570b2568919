SELECT source_file, row_idx, value AS ecuacion_normalizada, {{numpy_value}} AS ecuacion_numpy,
    value <> by_default AS changed
FROM (
    SELECT source_file, row_idx, ecuacion_normalizada AS by_default,
        array_to_string(list_transform(
            regexp_extract_all(ecuacion_normalizada, '[\pL\pM\p{Nd}_]+|.'),
            lambda word: IF(word IN ('dn', 'dap'), 'diam', IF(word = 'ht', 'alt', word))
        ), '') AS value
    FROM {{normalize_formulas}}
    WHERE ecuacion_normalizada IS NOT NULL
)

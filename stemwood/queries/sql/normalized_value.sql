-- Expression: the formula in `value` in its canonical spelling.
array_to_string(list_transform(
    regexp_extract_all(lower({{squished_value}}), '[\pL\pM\p{Nd}_]+|.'),
    lambda word: CASE
        WHEN word IN ('diametro', 'diámetro') THEN 'diam' WHEN word = 'altura' THEN 'alt' ELSE word
    END
), '')

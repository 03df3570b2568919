-- Expression: the canonical formula in `value` in its NumPy spelling.
array_to_string(list_transform(
    regexp_extract_all(lower({{squished_value}}), '(np\.)?[\pL\pM\p{Nd}_]+( ?\()?|.'),
    lambda word: CASE replace(word, ' ', '')
        WHEN 'exp(' THEN 'np.exp(' WHEN 'ln(' THEN 'np.log(' WHEN 'abs(' THEN 'np.abs('
        WHEN 'potencia(' THEN 'np.power(' WHEN 'pow(' THEN 'np.power('
        WHEN 'raiz(' THEN 'np.sqrt(' WHEN 'sqrt(' THEN 'np.sqrt(' ELSE word
    END
), '')

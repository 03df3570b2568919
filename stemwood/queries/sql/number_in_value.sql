-- Expression: the finite decimal number in the text `value`, or null.
CASE
    WHEN regexp_full_match({{squished_value}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({{squished_value}} AS DOUBLE))
    THEN try_cast({{squished_value}} AS DOUBLE)
END

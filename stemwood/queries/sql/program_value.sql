-- Expression: the value of the postfix `program` at `diam` and `alt`.
-- It is null if any step is not finite.
list_reduce(program, lambda s, token: list_transform(
    CASE token
        WHEN 'diam' THEN [diam::DOUBLE] || s
        WHEN 'alt' THEN [alt::DOUBLE] || s
        WHEN '+' THEN [s[2] + s[1]] || s[3:]
        WHEN '-' THEN [s[2] - s[1]] || s[3:]
        WHEN '*' THEN [s[2] * s[1]] || s[3:]
        WHEN '/' THEN [s[2] / nullif(s[1], 0)] || s[3:]
        WHEN 'power' THEN [pow(IF(s[2] = 0 AND s[1] < 0, NULL, s[2]), s[1])] || s[3:]
        WHEN 'sign-' THEN [-s[1]] || s[2:]
        WHEN 'exp' THEN [exp(s[1])] || s[2:]
        WHEN 'ln' THEN [ln(IF(s[1] > 0, s[1], NULL))] || s[2:]
        WHEN 'sqrt' THEN [sqrt(IF(s[1] >= 0, s[1], NULL))] || s[2:]
        WHEN 'abs' THEN [abs(s[1])] || s[2:]
        WHEN 'sign+' THEN s
        WHEN '(' THEN s
        ELSE [try_cast(token AS DOUBLE)] || s
    END,
    lambda x: IF(isfinite(x), x, NULL)
), []::DOUBLE[])[1]

-- The rows of `catalog` with the status of their formula and, if it is ok, its tokens and its
-- postfix program, by the shunting-yard algorithm.
WITH RECURSIVE tokenized AS (
    SELECT ecuacion_raw, list_transform(
        regexp_extract_all(
            lower(ecuacion_raw), '(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|[\pL_][\pL\d_]*|[^\t-\r\x85\pZ]'
        ),
        lambda token: CASE
            WHEN token IN ('diametro', 'diámetro', 'dn', 'dap') THEN 'diam'
            WHEN token IN ('altura', 'ht') THEN 'alt'
            WHEN token = 'potencia' THEN 'pow' WHEN token = 'raiz' THEN 'sqrt' ELSE token
        END
    ) AS tokens
    FROM (SELECT DISTINCT ecuacion_raw FROM catalog)
), walk AS (
    SELECT ecuacion_raw, tokens AS rest, []::VARCHAR[] AS stack, []::VARCHAR[] AS program,
        true AS wants_operand
    FROM tokenized
    UNION ALL
    SELECT ecuacion_raw,
        CASE move WHEN 'pop' THEN rest WHEN 'call' THEN rest[3:] ELSE rest[2:] END,
        CASE
            WHEN move = 'operand' THEN stack
            WHEN move IN ('pop', 'close') THEN stack[2:]
            WHEN move = 'comma' THEN ['power'] || stack[2:]
            ELSE [IF(move = 'sign', 'sign', '') || rest[1]] || stack
        END,
        program || CASE
            WHEN move = 'operand' THEN rest[:1] WHEN move IN ('pop', 'close') THEN stack[:1] ELSE []
        END,
        move NOT IN ('operand', 'pop', 'close')
    FROM (
        SELECT *, IF(wants_operand, CASE
            WHEN regexp_matches(rest[1], '^(\.?\d|diam$|alt$)') THEN 'operand'
            WHEN rest[1] IN ('+', '-') THEN 'sign'
            WHEN rest[1] = '(' THEN 'push'
            WHEN rest[1] IN ('exp', 'ln', 'sqrt', 'abs', 'pow') AND rest[2] = '(' THEN 'call'
        END, CASE
            WHEN stack[1] IN ('sign+', 'sign-', '*', '/') THEN 'pop'
            WHEN stack[1] IN ('+', '-') AND coalesce(rest[1], '') NOT IN ('*', '/') THEN 'pop'
            WHEN rest[1] IN ('+', '-', '*', '/') THEN 'push'
            WHEN rest[1] = ',' AND stack[1] = 'pow' THEN 'comma'
            WHEN rest[1] = ')' AND stack[1] <> 'pow' THEN 'close'
        END) AS move
        FROM walk
    )
    WHERE move IS NOT NULL
), programs AS (
    SELECT ecuacion_raw, program FROM walk WHERE rest = [] AND stack = [] AND NOT wants_operand
)
SELECT *, nombrecientifico_apg_raw AS taxon, CASE
    WHEN program IS NOT NULL THEN 'ok' WHEN tokens <> [] THEN 'unsupported' ELSE 'missing_equation'
END AS status
FROM catalog LEFT JOIN tokenized USING (ecuacion_raw) LEFT JOIN programs USING (ecuacion_raw)

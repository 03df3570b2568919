WITH sources AS (
    SELECT fuente_clave,
        (
            SELECT fuente_referencia FROM equation_application AS b
            WHERE b.fuente_clave = a.fuente_clave AND fuente_referencia IS NOT NULL
            GROUP BY ALL ORDER BY count(*) DESC, fuente_referencia LIMIT 1
        ) AS fuente_referencia,
        count(*) AS n_applications, count(DISTINCT nombrecientifico_apg_raw) AS n_taxa,
        count(DISTINCT estado) AS n_states
    FROM equation_application AS a
    WHERE fuente_clave IS NOT NULL
    GROUP BY fuente_clave
)
SELECT * EXCLUDE (folded),
    IF(folded <> '', min(fuente_clave) OVER (PARTITION BY folded), fuente_clave) AS publication_key
FROM (
    SELECT *, regexp_replace(strip_accents(lower(fuente_referencia)), '[^\pL\p{Nd}]', '', 'g')
        AS folded
    FROM sources
)

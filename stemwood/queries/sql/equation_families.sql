WITH RECURSIVE uses AS (
    SELECT clave_ecuacion, ecuacion_normalizada, count(*) AS n
    FROM equation_application WHERE clave_ecuacion IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT a.clave_ecuacion AS one, b.clave_ecuacion AS other
    FROM uses AS a JOIN uses AS b USING (ecuacion_normalizada)
), reachable AS (
    SELECT clave_ecuacion, clave_ecuacion AS relative_key FROM uses
    UNION
    SELECT clave_ecuacion, other FROM reachable JOIN links ON one = relative_key
), members AS (
    SELECT clave_ecuacion, min(relative_key) AS family_key FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT family_key, count(DISTINCT clave_ecuacion) AS n_keys, sum(n)::BIGINT AS n_applications
    FROM members NATURAL JOIN uses GROUP BY ALL
) USING (family_key)

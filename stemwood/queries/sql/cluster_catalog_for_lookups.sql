WITH keyed AS (
    SELECT *, unnest(['taxon', 'place', 'source', 'level']) AS access_path,
        unnest([[nombrecientifico_apg_raw], [estado, clave_umafor, cveecon4], [fuente_clave],
            [lpad((nivel_asignacion + 2147483648)::VARCHAR, 10, '0')]]) AS sought
    FROM equation_application
), most_frequent AS (
    SELECT access_path, sought FROM keyed WHERE list_count(sought) = len(sought)
    GROUP BY access_path, sought
    QUALIFY row_number() OVER (PARTITION BY access_path ORDER BY count(*) DESC, sought) = 1
)
SELECT access_path, equation_application_id, clave_ecuacion, ecuacion_raw
FROM keyed NATURAL JOIN most_frequent

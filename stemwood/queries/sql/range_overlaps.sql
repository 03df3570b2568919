WITH ranges AS (FROM equation_application WHERE isfinite(dbh_min_cm) AND isfinite(dbh_max_cm))
SELECT a.equation_application_id AS first_id, b.equation_application_id AS second_id,
    greatest(a.dbh_min_cm, b.dbh_min_cm) AS overlap_min_cm,
    least(a.dbh_max_cm, b.dbh_max_cm) AS overlap_max_cm
FROM ranges AS a JOIN ranges AS b USING (estado, clave_umafor, cveecon4, nombrecientifico_apg_raw)
WHERE first_id < second_id AND a.ecuacion_normalizada <> b.ecuacion_normalizada
    AND overlap_min_cm < overlap_max_cm

WITH records AS (
    SELECT csv_path, header, unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
    FROM {{staged_fields}} JOIN {{check_staging_files}} USING (csv_path)
    WHERE accepted
), bound AS (
    SELECT csv_path, record_no, list_distinct(header) AS names,
        list_transform(names, lambda name: fields[list_position(header, name)]) AS texts,
        map(names, texts) AS t,
        map(names, list_transform(texts, lambda value: {{number_in_value}})) AS n
    FROM records
    WHERE len(fields) = len(header)
)
SELECT csv_path, record_no, t['estado'] AS estado, t['clave_umafor'] AS clave_umafor,
    t['cveecon4'] AS cveecon4, t['nombrecientifico_apg_raw'] AS nombrecientifico_apg_raw,
    try_cast(trunc(n['nivel_asignacion']) AS INTEGER) AS nivel_asignacion,
    t['clave_ecuacion'] AS clave_ecuacion, t['ecuacion_raw'] AS ecuacion_raw,
    t['fuente_clave'] AS fuente_clave, t['dbh_range_cm_raw'] AS dbh_range_cm_raw,
    t['height_range_m_raw'] AS height_range_m_raw, t['response_variable'] AS response_variable,
    t['ecuacion_normalizada'] AS ecuacion_normalizada, t['ecuacion_numpy'] AS ecuacion_numpy,
    n['dbh_min_cm'] AS dbh_min_cm, n['dbh_max_cm'] AS dbh_max_cm,
    n['alt_min_m'] AS alt_min_m, n['alt_max_m'] AS alt_max_m,
    t['parse_status'] AS parse_status, t['parse_notes'] AS parse_notes,
    t['nivel_asignacion_desc'] AS nivel_asignacion_desc, t['fuente_referencia'] AS fuente_referencia
FROM bound

SELECT csv_path, missing = [] AS accepted,
    IF(accepted, NULL, array_to_string(missing, ', ')) AS missing_columns,
    IF(accepted, len(records), NULL) AS n_records,
    IF(accepted, len(list_filter(records, lambda r: len(r) <> len(header))), NULL) AS n_bad_records
FROM (
    SELECT *, list_filter([
        'estado', 'clave_umafor', 'cveecon4', 'nombrecientifico_apg_raw', 'nivel_asignacion',
        'nivel_asignacion_desc', 'clave_ecuacion', 'fuente_clave', 'fuente_referencia',
        'ecuacion_raw', 'ecuacion_normalizada', 'dbh_range_cm_raw', 'dbh_min_cm', 'dbh_max_cm',
        'height_range_m_raw', 'alt_min_m', 'alt_max_m', 'response_variable', 'parse_status',
        'parse_notes'
    ], lambda name: list_position(header, name) IS NULL) AS missing
    FROM {{staged_fields}}
)

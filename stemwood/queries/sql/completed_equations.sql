-- The rows of `equations` with everything that follows from their ten tidied columns.
SELECT * EXCLUDE (bounds), bounds[1] AS dbh_min_cm, bounds[2] AS dbh_max_cm,
    bounds[3] AS alt_min_m, bounds[4] AS alt_max_m,
    IF(ecuacion_raw IS NULL, 'missing_equation', 'ok') AS parse_status, NULL::VARCHAR AS parse_notes
FROM (
    SELECT *,
        list_transform([ecuacion_normalizada], lambda value: {{numpy_value}})[1] AS ecuacion_numpy,
        flatten(list_transform(
            [dbh_range_cm_raw, height_range_m_raw], lambda value: {{bounds_in_value}}
        )) AS bounds
    FROM (
        SELECT * EXCLUDE (value), 'VRTAcc_m3' AS response_variable,
            {{normalized_value}} AS ecuacion_normalizada
        FROM (SELECT *, ecuacion_raw AS value FROM equations)
    )
)

WITH corners AS (
    SELECT *, unnest([dbh_min_cm, dbh_max_cm, dbh_min_cm, dbh_max_cm]) AS diam,
        unnest([alt_min_m, alt_min_m, alt_max_m, alt_max_m]) AS alt
    FROM {{checked_applications}}
    WHERE status = 'ok' AND 0 < dbh_min_cm AND dbh_min_cm < dbh_max_cm AND isfinite(dbh_max_cm)
        AND 0 < alt_min_m AND alt_min_m < alt_max_m AND isfinite(alt_max_m)
), computed AS (
    SELECT equation_application_id, pi() / 4 * (dbh_max_cm / 100) ** 2 * alt_max_m AS cylinder,
        list({{program_value}} ORDER BY alt, diam) AS v
    FROM corners GROUP BY ALL
)
SELECT equation_application_id, v[1] AS small_volume_m3, v[4] AS large_volume_m3, CASE
    WHEN list_count(v) < 4 THEN 'undefined'
    WHEN list_min(v) <= 0 THEN 'not_positive'
    WHEN v[2] < v[1] OR v[3] < v[1] OR v[4] < v[2] OR v[4] < v[3] THEN 'decreasing'
    WHEN v[4] > cylinder THEN 'above_cylinder'
    ELSE 'plausible'
END AS verdict
FROM computed

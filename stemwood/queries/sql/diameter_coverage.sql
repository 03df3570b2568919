WITH ranges AS (
    SELECT *, [estado, clave_umafor, cveecon4, nombrecientifico_apg_raw] AS site,
        coalesce(dbh_min_cm > max(dbh_max_cm) OVER (
            PARTITION BY site ORDER BY dbh_min_cm, equation_application_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true) AS starts
    FROM {{checked_applications}}
    WHERE status = 'ok' AND list_count(site) = 4
        AND isfinite(dbh_min_cm) AND isfinite(dbh_max_cm) AND dbh_min_cm <= dbh_max_cm
), stretches AS (
    SELECT estado, clave_umafor, cveecon4, nombrecientifico_apg_raw, n::INTEGER AS stretch_no,
        min(dbh_min_cm) AS from_cm, max(dbh_max_cm) AS to_cm, count(*) AS n_applications
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY site ORDER BY dbh_min_cm) AS n FROM ranges)
    GROUP BY ALL
)
SELECT *, lead(from_cm) OVER (
    PARTITION BY estado, clave_umafor, cveecon4, nombrecientifico_apg_raw ORDER BY stretch_no
) - to_cm AS gap_after_cm
FROM stretches

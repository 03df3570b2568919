-- Each of the `trees` with each of the checked `equations` of its place and taxon.
SELECT * REPLACE (
    IF(status = 'ok' AND volume_m3 IS NULL, 'undefined', coalesce(status, 'no_equation')) AS status
)
FROM (
    SELECT *, {{program_value}} AS volume_m3, IF(status IS NULL, NULL, {{sizes_in_range}}) in_range
    FROM trees LEFT JOIN equations USING (estado, clave_umafor, cveecon4, taxon)
)

SELECT cveecon4, taxon, count(*) AS n_measurements
FROM {{located_measurements}}
WHERE cveecon4 IS NOT NULL AND taxon IS NOT NULL
GROUP BY cveecon4, taxon
QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()

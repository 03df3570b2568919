SELECT *, ln(diam) AS d, ln(alt) AS h, ln(measured_volume_m3) AS v
FROM felled_trees
WHERE diam > 0 AND alt > 0 AND measured_volume_m3 > 0 AND isfinite(diam + alt + measured_volume_m3)

-- Expression: whether `diam` and `alt` meet all finite bounds of an application.
(isfinite(dbh_min_cm) IS NOT TRUE OR isfinite(diam) IS TRUE AND diam >= dbh_min_cm)
AND (isfinite(dbh_max_cm) IS NOT TRUE OR isfinite(diam) IS TRUE AND diam <= dbh_max_cm)
AND (isfinite(alt_min_m) IS NOT TRUE OR isfinite(alt) IS TRUE AND alt >= alt_min_m)
AND (isfinite(alt_max_m) IS NOT TRUE OR isfinite(alt) IS TRUE AND alt <= alt_max_m)

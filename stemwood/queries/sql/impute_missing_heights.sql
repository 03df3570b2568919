WITH sized AS (
    SELECT DISTINCT measurement_id, taxon, ln(diam) AS d,
        ln(IF(isfinite(alt) AND alt > 0, alt, NULL)) AS h
    FROM tree_measurements WHERE isfinite(diam) AND diam > 0
), lines AS (
    SELECT taxon, IF(grouping(taxon) = 1, 'pooled', 'taxon') AS model, count(*) AS n,
        regr_intercept(h, d) AS intercept, regr_slope(h, d) AS slope
    FROM sized WHERE h IS NOT NULL
    GROUP BY ROLLUP (taxon)
    HAVING count(*) >= 10 AND count(DISTINCT d) > 1
)
SELECT measurement_id, coalesce(model, 'none') AS model,
    exp(intercept + slope * d) AS predicted_alt, n AS n_training
FROM (FROM sized WHERE h IS NULL) AS t LEFT JOIN lines ON lines.taxon = t.taxon OR model = 'pooled'
QUALIFY row_number() OVER (PARTITION BY measurement_id ORDER BY lines.model DESC) = 1

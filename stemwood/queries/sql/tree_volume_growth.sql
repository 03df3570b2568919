WITH inventory AS {{build_tree_inventory}}
SELECT later.tree_id, later.survey_year, earlier.survey_year AS previous_year,
    (epoch(later.measured_at) - epoch(earlier.measured_at)) / (365.25 * 86400) AS years,
    (later.diam - earlier.diam) / years AS diam_growth_cm,
    (later.volume_m3 - earlier.volume_m3) / years AS volume_growth_m3,
    later.equation_application_id = earlier.equation_application_id AS same_equation
FROM inventory AS later ASOF JOIN inventory AS earlier
    ON later.tree_id = earlier.tree_id AND later.survey_year > earlier.survey_year

WITH inventory AS {{build_tree_inventory}},
surveys AS (SELECT DISTINCT plot_id, survey_year FROM inventory),
periods AS (
    SELECT plot_id, later.survey_year, max(earlier.survey_year) AS previous_year
    FROM surveys AS later JOIN surveys AS earlier USING (plot_id)
    WHERE earlier.survey_year < later.survey_year
    GROUP BY ALL
),
trees AS (
    FROM (
        SELECT periods.*, tree_id, true AS is_there, volume_m3 AS later
        FROM periods JOIN inventory USING (plot_id, survey_year)
    ) FULL JOIN (
        SELECT periods.*, tree_id, true AS was_there, volume_m3 AS earlier
        FROM periods JOIN inventory
            ON periods.plot_id = inventory.plot_id AND previous_year = inventory.survey_year
    ) USING (plot_id, survey_year, previous_year, tree_id)
)
SELECT plot_id, survey_year, previous_year,
    count(*) FILTER (is_there AND was_there) AS n_survivors,
    count(*) FILTER (was_there IS NULL) AS n_recruits,
    count(*) FILTER (is_there IS NULL) AS n_lost,
    count(*) FILTER (is_there AND later IS NULL OR was_there AND earlier IS NULL)
        AS n_without_volume,
    coalesce(sum(later - earlier), 0) AS growth_m3,
    coalesce(sum(later) FILTER (was_there IS NULL), 0) AS recruited_m3,
    coalesce(sum(earlier) FILTER (is_there IS NULL), 0) AS lost_m3,
    (growth_m3 + recruited_m3 - lost_m3) / IF(isfinite(area_ha) AND area_ha > 0, area_ha, NULL)
        / (survey_year - previous_year) AS net_m3_ha_year
FROM trees JOIN plots USING (plot_id)
GROUP BY plot_id, survey_year, previous_year, area_ha

SELECT *, sum(volume_m3) OVER (PARTITION BY estado ORDER BY diam_class_cm)
    / nullif(sum(volume_m3) OVER (PARTITION BY estado), 0) AS cumulative_share
FROM (
    SELECT estado, least(floor(diam / 5) * 5, 150)::INTEGER AS diam_class_cm, count(*) AS n_trees,
        avg(alt) AS mean_alt, coalesce(sum(volume_m3), 0) AS volume_m3
    FROM {{standing_trees}} GROUP BY ALL
)

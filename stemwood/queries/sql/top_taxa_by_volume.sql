SELECT estado, taxon,
    (row_number() OVER (PARTITION BY estado ORDER BY total DESC, taxon))::INTEGER AS volume_rank,
    n_trees, total AS volume_m3, total / sum(total) OVER (PARTITION BY estado) AS volume_share
FROM (
    SELECT estado, taxon, count(*) AS n_trees, sum(volume_m3) AS total
    FROM {{standing_trees}} WHERE volume_m3 IS NOT NULL GROUP BY ALL
)
QUALIFY volume_rank <= 10

SELECT taxon, count(*) AS n_measurements, sum(low) AS low_volume_m3, sum(high) AS high_volume_m3,
    median(high / low) AS median_ratio, max(high / low) AS max_ratio
FROM (
    SELECT measurement_id, taxon, min(volume_m3) AS low, max(volume_m3) AS high
    FROM {{measurement_pairs}} WHERE in_range AND volume_m3 > 0 GROUP BY ALL HAVING count(*) > 1
)
GROUP BY taxon

SELECT measurement_id, CASE
    WHEN tree_id IS NULL THEN 'no_tree'
    WHEN measured_at IS NULL THEN 'no_time'
    WHEN (plot_id IN (SELECT plot_id FROM plots)) IS NOT TRUE THEN 'unknown_plot'
    WHEN coalesce({{squished_value}}, '') = '' THEN 'no_taxon'
    WHEN (isfinite(diam) AND diam > 0) IS NOT TRUE THEN 'bad_diam'
    WHEN NOT (isfinite(alt) AND alt > 0) THEN 'bad_alt'
END AS reason, n_deliveries
FROM (SELECT *, taxon AS value, count(*) AS n_deliveries FROM tree_measurements GROUP BY ALL)
WHERE reason IS NOT NULL

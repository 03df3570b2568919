SELECT 'built_at' AS key,
    strftime(make_timestamp(coalesce(epoch_us(max(modified_at)), 0)), '%Y-%m-%d %H:%M:%S') AS value
FROM staging_files
UNION ALL SELECT 'csv_path', 'staging_files'
UNION ALL SELECT 'n_equation_application', count(*)::VARCHAR FROM {{read_staging_csv}}

SELECT * EXCLUDE (csv_path, record_no) FROM {{read_staging_csv}}

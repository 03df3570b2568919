SELECT row_number() OVER (ORDER BY csv_path, record_no) AS equation_application_id,
    csv_path, record_no
FROM {{read_staging_csv}}

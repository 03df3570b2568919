SELECT source_file FROM {{validate_workbooks}} WHERE status = 'ok'

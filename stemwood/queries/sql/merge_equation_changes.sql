SELECT * EXCLUDE (last_change_id) FROM {{stream_equation_changes}}

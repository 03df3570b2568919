SELECT * EXCLUDE (dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m, parse_status, parse_notes)
FROM {{completed_sheet_rows}}

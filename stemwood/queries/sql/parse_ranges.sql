SELECT source_file, row_idx, dbh_range_cm_raw, height_range_m_raw,
    dbh_min_cm, dbh_max_cm, alt_min_m, alt_max_m
FROM {{completed_sheet_rows}}

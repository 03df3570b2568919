WITH tidy AS {{tidy_sheet_rows}}
SELECT * FROM (WITH sheet_rows AS (FROM tidy) FROM {{map_by_position}})

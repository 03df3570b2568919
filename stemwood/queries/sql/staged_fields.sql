-- Each staged file as its header and its records, all as lists of unquoted fields.
SELECT csv_path, coalesce(lines[1], []) AS header, lines[2:] AS records
FROM (
    SELECT csv_path, list_transform(
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',(("[^"]*")+|[^,]*)', 1),
            lambda field: nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        )
    ) AS lines
    FROM staging_files
)

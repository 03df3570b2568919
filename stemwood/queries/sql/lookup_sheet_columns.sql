WITH lookup_rows AS (
    SELECT *, IF(sheet = 'Referencias', 1, 2) AS header_row,
        max(len(cells)) OVER (PARTITION BY source_file, sheet) AS width
    FROM {{tidy_sheet_rows}}
    WHERE sheet IN ('NivelesdeAsignación', 'Referencias')
), profiled AS (
    SELECT source_file, sheet, p::INTEGER AS position,
        any_value(cells[p]) FILTER (row_idx = header_row) AS header,
        count(cells[p]) FILTER (row_idx > header_row) AS n_values,
        avg(length(cells[p]) - 100 * regexp_full_match(cells[p], '\d+(\.\d+)?')::INTEGER)
            FILTER (row_idx > header_row) AS text_score
    FROM lookup_rows, unnest(range(1, width + 1)) AS positions(p)
    GROUP BY ALL
)
SELECT source_file, sheet, position, header,
    IF(count(header) OVER (PARTITION BY source_file, sheet, header) = 1,
        header, concat(header, '...', position)) AS column_name,
    n_values, sheet = 'Referencias' OR n_values > 0 AS kept, text_score
FROM profiled
QUALIFY position <= max(IF(header IS NOT NULL OR n_values > 0, position, 0))
    OVER (PARTITION BY source_file, sheet)

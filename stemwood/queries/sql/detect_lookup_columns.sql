WITH candidates AS {{detect_columns}}, sole AS (
    SELECT source_file, role, min(position) AS position
    FROM candidates GROUP BY ALL HAVING count(*) = 1
), decided AS (
    SELECT source_file,
        coalesce(min(position) FILTER (role = 'assignment_levels'),
            min(position) FILTER (role = 'levels')) AS level_position,
        min(position) FILTER (role = 'sources') AS source_position,
        min(position) FILTER (role = 'citations') AS reference_position
    FROM (SELECT DISTINCT source_file FROM sheet_rows) LEFT JOIN sole USING (source_file)
    GROUP BY source_file
)
SELECT source_file, level_position,
    (
        SELECT position FROM candidates AS c
        WHERE c.source_file = d.source_file AND role = 'descriptions' AND position <> level_position
        ORDER BY text_score DESC, position LIMIT 1
    ) AS description_position,
    source_position, reference_position
FROM decided AS d

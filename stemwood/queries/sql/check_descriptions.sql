SELECT source_file, count(*) AS n_levels,
    count(*) FILTER (NOT regexp_full_match(nivel_asignacion_desc, '\d+(\.\d+)?')) > 0 AS has_text
FROM {{clean_levels}}
GROUP BY source_file

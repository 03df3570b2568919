SELECT source_file, parse_status, count(*) AS n_rows FROM {{clean_equation_rows}} GROUP BY ALL

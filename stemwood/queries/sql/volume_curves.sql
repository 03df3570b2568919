SELECT formula_id, list({{program_value}} ORDER BY diam, alt) AS volumes
FROM {{computable_formulas}}, (VALUES (10), (60)) AS d(diam), (VALUES (5), (30)) AS h(alt)
GROUP BY formula_id
HAVING list_count(volumes) = 4 AND list_min(volumes) > 0

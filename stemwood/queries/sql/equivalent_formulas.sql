WITH curves AS {{volume_curves}}
SELECT a.formula_id AS first_id, b.formula_id AS second_id, list_max([
    greatest(a.volumes[i], b.volumes[i]) / least(a.volumes[i], b.volumes[i]) FOR i IN [1, 2, 3, 4]
]) AS max_ratio
FROM curves AS a JOIN curves AS b
    ON b.volumes[1] BETWEEN a.volumes[1] / 1.01 AND a.volumes[1] * 1.01
WHERE first_id < second_id AND max_ratio <= 1.0001

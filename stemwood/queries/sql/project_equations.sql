SELECT * EXCLUDE (value) REPLACE ({{level_in_value}} AS nivel_asignacion)
FROM (SELECT *, nivel_asignacion AS value FROM {{squish_strings}})

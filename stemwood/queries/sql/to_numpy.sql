SELECT *, list_transform([ecuacion_normalizada], lambda value: {{numpy_value}})[1] AS ecuacion_numpy
FROM {{normalize_equation}}

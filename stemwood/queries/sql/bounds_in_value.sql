-- Expression: the minimum and the maximum of the range in the text `value`, as a list.
list_transform(
    [regexp_extract(value, '^([^-]*)-', 1), regexp_extract(value, '(?s)-(.*)', 1)],
    lambda value: {{number_in_value}}
)

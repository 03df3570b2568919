SELECT equation_application_id, status, list_contains(program, 'diam') AS uses_diam,
    list_contains(program, 'alt') AS uses_alt
FROM {{checked_applications}}

SELECT *, count(*) OVER (PARTITION BY shape) AS n_same_shape
FROM (
    SELECT equation_application_id,
        array_to_string([IF(regexp_matches(t, '\d'), '#', t) FOR t IN tokens], '') AS shape,
        [t::DOUBLE FOR t IN list_filter(tokens, lambda t: regexp_matches(t, '\d'))] AS coefficients
    FROM {{checked_applications}}
    WHERE status = 'ok'
)

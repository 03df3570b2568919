-- Expression: the text in `value` with each run of white space as one space, trimmed.
trim(regexp_replace(value, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')

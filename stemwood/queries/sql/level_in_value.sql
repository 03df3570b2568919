-- Expression: the number in the text `value`, truncated to a 32-bit integer, or null.
try_cast(trunc({{number_in_value}}) AS INTEGER)

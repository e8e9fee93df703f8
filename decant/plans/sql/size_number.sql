-- Part of other statements: size_code as a number.
CASE WHEN regexp_full_match(size_code, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN TRY_CAST(size_code AS DOUBLE)
END

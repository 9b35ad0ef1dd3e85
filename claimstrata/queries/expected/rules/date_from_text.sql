-- A function from text to its date, or to null.
lambda written: try(apply(
    [regexp_extract(written, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd'])],
    lambda part: make_date(part.y::INT, IF(part.m = '', '1', part.m)::INT, IF(part.d = '', '1', part.d)::INT)
)[1])

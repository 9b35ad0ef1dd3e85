-- The raw lines that hold a record, split into fields. An empty field is null.
SELECT
    *,
    [
        nullif(IF(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
FROM feed_lines
WHERE line_no != 1 AND trim(raw_line, ' ') != ''

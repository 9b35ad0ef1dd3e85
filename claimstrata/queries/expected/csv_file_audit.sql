WITH layouts(feed, header) AS (VALUES
    ('claims', 'claim_id,member_id,provider_id,service_date,diagnosis_code,procedure_code,billed_amount,paid_amount,claim_status'),
    ('members', 'member_id,full_name,date_of_birth,gender,city,state,plan_id'),
    ('providers', 'provider_id,provider_name,specialty,npi,city,state')
)
SELECT
    source_file, feed,
    bool_or(line_no = 1 AND raw_line = header) AS header_matches,
    count(fields) AS data_lines,
    count(*) FILTER (line_no != 1 AND fields IS NULL) AS blank_lines,
    count(*) FILTER (len(fields) < len(string_split(header, ','))) AS short_lines,
    count(*) FILTER (len(fields) > len(string_split(header, ','))) AS long_lines,
    count(*) FILTER (
        feed = 'claims' AND list_count(fields[7:8]) > list_count(try_cast(fields[7:8] AS DOUBLE[]))
    ) AS bad_amount_lines
FROM feed_lines
JOIN layouts USING (feed)
LEFT JOIN (SELECT source_file, line_no, fields FROM data_lines) USING (source_file, line_no)
GROUP BY 1, 2

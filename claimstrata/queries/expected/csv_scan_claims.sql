SELECT
    source_file, line_no, fields[1] AS claim_id, fields[2] AS member_id, fields[3] AS provider_id,
    fields[4] AS service_date, fields[5] AS diagnosis_code, fields[6] AS procedure_code,
    try_cast(fields[7] AS DOUBLE) AS billed_amount, try_cast(fields[8] AS DOUBLE) AS paid_amount,
    fields[9] AS claim_status, delivered_at
FROM data_lines
WHERE feed = 'claims'

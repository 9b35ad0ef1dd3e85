WITH layouts(feed, header) AS (VALUES
    ('claims', 'claim_id,member_id,provider_id,service_date,diagnosis_code,procedure_code,billed_amount,paid_amount,claim_status'),
    ('members', 'member_id,full_name,date_of_birth,gender,city,state,plan_id'),
    ('providers', 'provider_id,provider_name,specialty,npi,city,state')
), loaded AS (
    SELECT 'claims' AS feed, claim_id AS id, ${claim_hash} AS record_hash, delivered_at FROM csv_scan_claims
    UNION ALL
    SELECT feed, fields[1], apply([list_resize(fields, len(string_split(header, ',')))], ${hash_of_fields})[1], delivered_at
    FROM data_lines JOIN layouts USING (feed)
    WHERE feed != 'claims'
)
SELECT
    feed AS dataset, header || ',source_file,record_hash,ingested_at,record_source' AS column_names,
    count(record_hash) AS row_count, count(record_hash) - count(id) AS null_key_rows,
    count(DISTINCT id) AS distinct_keys, count(DISTINCT record_hash) AS distinct_records,
    max(delivered_at) AS last_ingested_at
FROM layouts LEFT JOIN loaded USING (feed)
GROUP BY 1, 2

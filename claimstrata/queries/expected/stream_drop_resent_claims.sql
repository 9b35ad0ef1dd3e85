SELECT *, ${claim_hash} AS record_hash
FROM (SELECT DISTINCT * EXCLUDE (source_file, line_no, delivered_at) FROM claim_deliveries)

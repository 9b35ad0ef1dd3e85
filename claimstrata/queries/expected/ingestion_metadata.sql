SELECT
    * EXCLUDE (line_no, delivered_at), ${claim_hash} AS record_hash, delivered_at AS ingested_at,
    'claims' AS record_source, line_no
FROM claim_deliveries

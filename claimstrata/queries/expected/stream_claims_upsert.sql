SELECT
    * EXCLUDE (line_no), min(delivered_at) OVER (PARTITION BY claim_id) AS first_delivered_at,
    count(*) OVER (PARTITION BY claim_id) AS times_delivered
FROM claim_deliveries
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY delivered_at DESC, source_file DESC, line_no DESC) = 1

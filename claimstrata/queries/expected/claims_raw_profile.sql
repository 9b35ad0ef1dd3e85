SELECT
    claim_status, count(*) AS claim_count,
    count(*) FILTER (claim_id IS NULL) AS missing_claim_id_count,
    count(*) FILTER (member_id IS NULL) AS missing_member_id_count,
    count(*) FILTER (provider_id IS NULL) AS missing_provider_id_count,
    count(*) FILTER (paid_amount < 0) AS negative_paid_amount_count
FROM claims
GROUP BY 1

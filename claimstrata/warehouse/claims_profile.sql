-- Missing ids and negative payments of the landed claims, per status as it was sent.
SELECT
    claim_status,
    count(*) AS claim_count,
    count(*) - count(claim_id) AS missing_claim_id_count,
    count(*) - count(member_id) AS missing_member_id_count,
    count(*) - count(provider_id) AS missing_provider_id_count,
    count_if(paid_amount < 0) AS negative_paid_amount_count
FROM bronze_claims
GROUP BY ALL
ORDER BY 1

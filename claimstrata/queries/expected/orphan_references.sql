SELECT
    'member' AS reference_type, member_id AS missing_id, count(*) AS claim_count,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount,
    (SELECT min(delivered_at) FROM member_deliveries WHERE member_id = claim.member_id) AS first_delivered_at
FROM exact_claims AS claim ANTI JOIN members USING (member_id)
GROUP BY member_id
UNION ALL
SELECT
    'provider', provider_id, count(*), round(sum(paid), 2)::DOUBLE,
    (SELECT min(delivered_at) FROM provider_deliveries WHERE provider_id = claim.provider_id)
FROM exact_claims AS claim ANTI JOIN providers USING (provider_id)
GROUP BY provider_id

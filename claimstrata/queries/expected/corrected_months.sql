-- The months that this run has to refresh.
FROM (
    SELECT claim_month FROM silver_member_claims SEMI JOIN corrected_claim_ids USING (claim_id)
    UNION
    SELECT claim_month FROM corrected_claims
)
WHERE claim_month IS NOT NULL

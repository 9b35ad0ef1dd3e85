-- Silver after one run over the claim deliveries alone.
FROM silver_member_claims ANTI JOIN corrected_claims USING (claim_id)
UNION ALL
FROM corrected_claims

FROM silver_member_claims ANTI JOIN rebuilt_claims USING (claim_id)
UNION ALL
FROM rebuilt_claims

-- Their new silver rows.
WITH ${only_claims_merged}
FROM (${member_claims}) SEMI JOIN corrected_claim_ids USING (claim_id)

-- The new silver rows of the claims that all deliveries impact.
FROM silver_incremental_with_deletes SEMI JOIN impacted_claim_ids USING (claim_id)

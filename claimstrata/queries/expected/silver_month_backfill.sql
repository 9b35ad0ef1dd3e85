WITH backfilled AS (
    FROM silver_member_claims ANTI JOIN pending_months USING (claim_month)
    UNION ALL
    FROM silver_incremental_with_deletes SEMI JOIN pending_months USING (claim_month)
)
SELECT
    claim_month, count(*) AS row_count, count(DISTINCT claim_id) AS distinct_claims,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount, max(last_touched_at) AS last_touched_at,
    coalesce(claim_month IN (FROM pending_months), false) AS replaced
FROM (SELECT *, ${exact_amounts} FROM backfilled)
GROUP BY 1

SELECT claim_month, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
FROM (
    SELECT claim_month, true AS is_old FROM silver_member_claims SEMI JOIN impacted_claim_ids USING (claim_id)
    UNION ALL
    SELECT claim_month, false FROM rebuilt_claims
)
WHERE claim_month IS NOT NULL
GROUP BY 1

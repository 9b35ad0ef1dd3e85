-- The silver metrics of `silver`.
SELECT
    claim_month, plan_id, claim_status, count(*) AS claim_count,
    round(sum(billed), 2)::DOUBLE AS total_billed_amount, round(sum(paid), 2)::DOUBLE AS total_paid_amount,
    ${average_responsibility}, max(last_touched_at) AS source_max_last_touched_at
FROM (SELECT *, ${exact_amounts} FROM silver)
GROUP BY 1, 2, 3

-- Claim counts and amounts by month, plan and status. Sums are exact decimals.
-- With a divisor of few digits, a quotient keeps enough places to be rounded only once.
SELECT
    claim_month, plan_id, claim_status,
    count(*) AS claim_count,
    round(sum(billed_amount::DECIMAL(37, 16)), 2)::DOUBLE AS total_billed_amount,
    round(sum(paid_amount::DECIMAL(37, 16)), 2)::DOUBLE AS total_paid_amount,
    round(
        try_divide(sum(patient_responsibility::DECIMAL(37, 16)), count(patient_responsibility)::DECIMAL(13)), 2
    )::DOUBLE AS average_patient_responsibility,
    max(last_touched_at) AS source_max_last_touched_at
FROM silver_member_claims
GROUP BY ALL
ORDER BY 1, 2, 3

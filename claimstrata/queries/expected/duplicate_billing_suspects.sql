SELECT
    member_id, provider_id, service_date, procedure_code, count(*) AS claim_count, min(claim_id) AS first_claim_id,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount, round(sum(paid) - max(paid), 2)::DOUBLE AS excess_paid_amount
FROM (
    SELECT member_id, provider_id, service_date, procedure_code, claim_id, max(paid) AS paid
    FROM exact_claims
    WHERE service_date IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY ALL
)
GROUP BY 1, 2, 3, 4
HAVING claim_count > 1

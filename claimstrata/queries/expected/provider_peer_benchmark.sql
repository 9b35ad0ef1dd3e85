WITH decided AS (
    SELECT
        *, claim_status = 'DENIED' AS denied,
        avg(paid) OVER (PARTITION BY procedure_code) AS usual_paid,
        avg(denied::INT) OVER (PARTITION BY procedure_code) AS usual_denied
    FROM exact_claims
    WHERE procedure_code IS NOT NULL AND claim_status IN ('PAID', 'DENIED')
)
SELECT
    provider_id, count(*) AS decided_claims, count(*) FILTER (denied) AS denied_claims,
    count(DISTINCT member_id) AS distinct_members, round(sum(paid), 2)::DOUBLE AS total_paid_amount,
    fsum(usual_paid) AS expected_paid_amount, fsum(usual_denied) AS expected_denials,
    total_paid_amount / nullif(expected_paid_amount, 0) AS cost_index,
    denied_claims / nullif(expected_denials, 0) AS denial_index
FROM decided
GROUP BY 1

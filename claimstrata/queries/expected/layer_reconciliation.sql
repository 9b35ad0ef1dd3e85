WITH bronze_claims AS (FROM claims),
traced AS (
    SELECT
        date_trunc('month', service_date)::DATE AS claim_month,
        IF(${is_valid}, paid_amount, NULL)::VARCHAR::DECIMAL(28, 10) AS paid,
        greatest((SELECT count(*) FROM members WHERE member_id = claim.member_id), 1)
            * greatest((SELECT count(*) FROM providers WHERE provider_id = claim.provider_id), 1)
            * (paid IS NOT NULL)::INT AS copies
    FROM (${standard_claims}) AS claim
), gold AS (
    SELECT claim_month AS month, sum(total_claims) AS claims, sum(total_paid_amount::DECIMAL(28, 2)) AS published
    FROM gold_monthly_cost_by_plan_state
    GROUP BY 1
)
SELECT
    claim_month, count(*) AS bronze_rows, count(*) - count(paid) AS rejected_rows,
    (sum(copies) - count(paid))::BIGINT AS multiplied_rows, sum(copies)::BIGINT AS silver_rows,
    coalesce(max(claims), 0)::BIGINT AS gold_claims,
    coalesce(round(sum(paid), 2), 0)::DOUBLE AS valid_paid_amount,
    coalesce(round(sum(paid * copies::INT), 2), 0)::DOUBLE AS silver_paid_amount,
    coalesce(max(published), 0)::DOUBLE AS gold_paid_amount
FROM traced LEFT JOIN gold ON claim_month IS NOT DISTINCT FROM month
GROUP BY 1

WITH monthly AS (SELECT plan_id, claim_month, sum(paid) AS paid FROM exact_silver WHERE claim_month IS NOT NULL GROUP BY ALL),
looking_back AS (
    SELECT this.plan_id, this.claim_month, other.paid, date_diff('month', other.claim_month, this.claim_month) AS back
    FROM monthly AS this JOIN monthly AS other ON this.plan_id IS NOT DISTINCT FROM other.plan_id
)
SELECT
    plan_id, claim_month,
    round(sum(paid) FILTER (back = 0), 2)::DOUBLE AS total_paid_amount,
    round(sum(paid) FILTER (back = 1), 2)::DOUBLE AS previous_month_paid,
    round(sum(paid) FILTER (back = 12), 2)::DOUBLE AS previous_year_paid,
    round(sum(paid) FILTER (back BETWEEN 0 AND 2), 2)::DOUBLE AS trailing_3_month_paid,
    round(sum(paid) FILTER (back BETWEEN 0 AND month(claim_month) - 1), 2)::DOUBLE AS year_to_date_paid,
    total_paid_amount / nullif(previous_year_paid, 0) AS year_over_year_ratio
FROM looking_back
GROUP BY 1, 2

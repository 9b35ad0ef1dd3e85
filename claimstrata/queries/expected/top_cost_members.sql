SELECT
    plan_id, year(service_date)::INT AS service_year,
    (row_number() OVER (PARTITION BY plan_id, service_year ORDER BY round(sum(paid), 2) DESC, member_id))::INT AS cost_rank,
    member_id, count(*) AS claim_count, count(*) FILTER (is_high_cost_claim) AS high_cost_claim_count,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount
FROM exact_silver
WHERE service_date IS NOT NULL
GROUP BY plan_id, service_year, member_id
QUALIFY cost_rank <= 25

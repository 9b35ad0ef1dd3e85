SELECT
    grouping(claim_month) = 1 AS all_months, grouping(plan_id) = 1 AS all_plans, grouping(member_state) = 1 AS all_states,
    claim_month, plan_id, member_state, count(*) AS total_claims,
    count(DISTINCT member_id) AS distinct_members, count(DISTINCT provider_id) AS distinct_providers,
    round(sum(billed), 2)::DOUBLE AS total_billed_amount, round(sum(paid), 2)::DOUBLE AS total_paid_amount
FROM exact_silver
GROUP BY CUBE (claim_month, plan_id, member_state)
HAVING total_claims > 0

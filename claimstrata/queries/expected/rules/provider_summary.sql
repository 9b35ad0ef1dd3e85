-- The provider report of `silver`.
SELECT
    claim_month, provider_specialty, provider_state, count(*) AS total_claims,
    count(DISTINCT provider_id) AS distinct_providers, count(DISTINCT member_id) AS distinct_members,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount, ${average_responsibility},
    count(*) FILTER (is_high_cost_claim) AS high_cost_claim_count,
    max(last_touched_at) AS source_max_last_touched_at
FROM (SELECT *, ${exact_amounts} FROM silver)
GROUP BY 1, 2, 3

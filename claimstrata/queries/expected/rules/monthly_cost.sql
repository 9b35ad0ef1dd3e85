-- The finance report of `silver`.
SELECT
    claim_month, plan_id, member_state, count(*) AS total_claims,
    count(DISTINCT member_id) AS distinct_members, count(DISTINCT provider_id) AS distinct_providers,
    round(sum(billed), 2)::DOUBLE AS total_billed_amount, round(sum(paid), 2)::DOUBLE AS total_paid_amount,
    apply([[sum(paid) * 100, count(paid)]], ${nearest})[1] / 100 AS average_paid_amount,
    max(last_touched_at) AS source_max_last_touched_at,
    IF(
        round(sum(billed), 2) = 0,
        0,
        apply([[round(sum(paid), 2) * 1000000, round(sum(billed), 2) * 100]], ${nearest})[1] / 10000
    ) AS paid_to_billed_ratio
FROM (SELECT *, ${exact_amounts} FROM silver)
GROUP BY 1, 2, 3

-- Monthly cost and reach by plan and member state. Sums are exact decimals.
-- With a divisor of few digits, a quotient keeps enough places to be rounded only once.
-- Each distinct count is taken on its own, so that no task keeps room for the sums beside every id.
WITH parts AS (
    SELECT
        claim_month, plan_id, member_state,
        0 AS members,
        0 AS providers,
        count(*) AS claims,
        sum(billed_amount::DECIMAL(37, 16)) AS billed,
        sum(paid_amount::DECIMAL(37, 16)) AS paid,
        count(paid_amount::DECIMAL(37, 16)) AS payments,
        max(last_touched_at) AS touched_at
    FROM silver_member_claims
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT claim_month, plan_id, member_state, count(DISTINCT member_id), 0, NULL, NULL, NULL, NULL, NULL
    FROM silver_member_claims
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT claim_month, plan_id, member_state, 0, count(DISTINCT provider_id), NULL, NULL, NULL, NULL, NULL
    FROM silver_member_claims
    GROUP BY 1, 2, 3
)
SELECT
    claim_month, plan_id, member_state,
    max(claims) AS total_claims,
    max(members) AS distinct_members,
    max(providers) AS distinct_providers,
    round(max(billed), 2)::DOUBLE AS total_billed_amount,
    round(max(paid), 2)::DOUBLE AS total_paid_amount,
    round(try_divide(max(paid), max(payments)::DECIMAL(13)), 2)::DOUBLE AS average_paid_amount,
    IF(
        round(max(billed), 2) = 0,
        0,
        round(try_divide(round(max(paid), 2), round(max(billed), 2)), 4)::DOUBLE
    ) AS paid_to_billed_ratio,
    max(touched_at) AS source_max_last_touched_at
FROM parts
GROUP BY ALL
ORDER BY 1, 2, 3

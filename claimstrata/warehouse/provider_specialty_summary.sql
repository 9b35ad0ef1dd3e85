-- Monthly volume, cost and high-cost claims by specialty and provider state. Sums are exact decimals.
-- With a divisor of few digits, a quotient keeps enough places to be rounded only once.
-- Each distinct count is taken on its own, so that no task keeps room for the sums beside every id.
WITH parts AS (
    SELECT
        claim_month, provider_specialty, provider_state,
        0 AS providers,
        0 AS members,
        count(*) AS claims,
        sum(paid_amount::DECIMAL(37, 16)) AS paid,
        try_divide(
            sum(patient_responsibility::DECIMAL(37, 16)), count(patient_responsibility)::DECIMAL(13)
        ) AS mean_owed,
        count_if(is_high_cost_claim) AS high_cost_claims,
        max(last_touched_at) AS touched_at
    FROM silver_member_claims
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT claim_month, provider_specialty, provider_state, count(DISTINCT provider_id), 0, NULL, NULL, NULL, NULL, NULL
    FROM silver_member_claims
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT claim_month, provider_specialty, provider_state, 0, count(DISTINCT member_id), NULL, NULL, NULL, NULL, NULL
    FROM silver_member_claims
    GROUP BY 1, 2, 3
)
SELECT
    claim_month, provider_specialty, provider_state,
    max(claims) AS total_claims,
    max(providers) AS distinct_providers,
    max(members) AS distinct_members,
    round(max(paid), 2)::DOUBLE AS total_paid_amount,
    round(max(mean_owed), 2)::DOUBLE AS average_patient_responsibility,
    max(high_cost_claims) AS high_cost_claim_count,
    max(touched_at) AS source_max_last_touched_at
FROM parts
GROUP BY ALL
ORDER BY 1, 2, 3

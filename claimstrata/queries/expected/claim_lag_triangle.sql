SELECT
    claim_month, date_diff('month', claim_month, date_trunc('month', ingested_at))::INT AS lag_months,
    count(*) AS claim_count, round(sum(paid), 2)::DOUBLE AS paid_amount,
    round(sum(sum(paid)) OVER (PARTITION BY claim_month ORDER BY lag_months), 2)::DOUBLE AS cumulative_paid_amount
FROM exact_claims
WHERE lag_months >= 0
GROUP BY 1, 2

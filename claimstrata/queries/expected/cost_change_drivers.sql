WITH settled AS (FROM exact_silver WHERE claim_status = 'PAID' AND claim_month IS NOT NULL),
prices AS (SELECT plan_id, procedure_code, claim_month, sum(paid)::DOUBLE / count(*) AS price FROM settled GROUP BY ALL),
months AS (
    SELECT plan_id, claim_month, count(*) AS claim_count, round(sum(paid), 2)::DOUBLE AS paid, fsum((
        SELECT arg_min(price, prices.claim_month) FROM prices
        WHERE prices.plan_id IS NOT DISTINCT FROM settled.plan_id
            AND prices.procedure_code IS NOT DISTINCT FROM settled.procedure_code
            AND date_diff('month', prices.claim_month, settled.claim_month) IN (0, 12)
    )) AS at_base_prices
    FROM settled
    GROUP BY 1, 2
)
SELECT
    this.plan_id, this.claim_month, earlier.claim_count AS claims_before, this.claim_count AS claims_now,
    earlier.paid AS paid_before, this.paid AS paid_now, this.at_base_prices AS paid_at_base_prices,
    claims_now / claims_before AS volume_index,
    paid_at_base_prices / nullif(paid_before * volume_index, 0) AS mix_index,
    paid_now / nullif(paid_at_base_prices, 0) AS price_index
FROM months AS this JOIN months AS earlier
    ON this.plan_id IS NOT DISTINCT FROM earlier.plan_id AND date_diff('month', earlier.claim_month, this.claim_month) = 12

WITH silver AS (FROM silver_incremental_merge),
chosen AS (
    FROM pending_months
    UNION
    SELECT claim_month FROM silver
    WHERE NOT EXISTS (FROM pending_months)
        AND last_touched_at > (SELECT max(source_max_last_touched_at) FROM gold_monthly_cost_by_plan_state)
)
SELECT *, false AS refreshed FROM gold_monthly_cost_by_plan_state ANTI JOIN chosen USING (claim_month)
UNION ALL
SELECT *, true FROM (${monthly_cost}) SEMI JOIN chosen USING (claim_month)

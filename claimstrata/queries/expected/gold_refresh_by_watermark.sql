WITH silver AS (FROM corrected_silver),
chosen AS (
    SELECT claim_month FROM silver
    WHERE last_touched_at > (SELECT max(source_max_last_touched_at) FROM gold_monthly_cost_by_plan_state)
)
SELECT *, false AS refreshed FROM gold_provider_specialty_summary ANTI JOIN chosen USING (claim_month)
WHERE claim_month IS NOT NULL
UNION ALL
SELECT *, true FROM (${provider_summary}) SEMI JOIN chosen USING (claim_month)

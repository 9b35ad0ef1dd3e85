SELECT
    * EXCLUDE (source_max_last_touched_at) REPLACE (claim_month::TIMESTAMP AS claim_month),
    source_max_last_touched_at
FROM gold_monthly_cost_by_plan_state

WITH silver AS (FROM silver_incremental_merge WHERE claim_month IS NOT NULL)
${monthly_cost}

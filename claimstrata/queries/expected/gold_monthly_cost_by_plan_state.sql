WITH silver AS (FROM silver_member_claims)
${monthly_cost}

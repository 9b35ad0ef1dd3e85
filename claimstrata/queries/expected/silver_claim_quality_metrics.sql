WITH silver AS (FROM silver_member_claims)
${quality_metrics}

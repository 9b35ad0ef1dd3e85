WITH silver AS (FROM silver_member_claims)
${provider_summary}

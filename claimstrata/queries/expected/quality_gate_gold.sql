WITH silver AS (FROM silver_member_claims)
FROM (${gold_gate})

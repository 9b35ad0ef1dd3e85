FROM silver_member_claims

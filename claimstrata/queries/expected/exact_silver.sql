-- The silver claims with exact amounts.
SELECT *, ${exact_amounts} FROM silver_member_claims

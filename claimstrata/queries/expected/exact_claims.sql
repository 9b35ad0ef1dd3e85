-- The cleaned claims with their month and exact amounts.
SELECT *, date_trunc('month', service_date)::DATE AS claim_month, ${exact_amounts} FROM clean_claims

-- The dated months of the finance report, rebuilt in full after all deliveries.
WITH ${all_feeds_merged}, silver AS (${member_claims})
SELECT *, ${bronze_rows} FROM (${monthly_cost}) WHERE claim_month IS NOT NULL

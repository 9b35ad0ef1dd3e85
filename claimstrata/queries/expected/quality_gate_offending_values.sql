WITH bronze_claims AS (FROM claims), bronze_members AS (FROM members), bronze_providers AS (FROM providers),
silver AS (FROM silver_member_claims)
SELECT 'bronze' AS layer, * FROM (WITH ${bronze_suite} ${suite_offences})
UNION ALL SELECT 'silver', * FROM (WITH ${silver_suite} ${suite_offences})
UNION ALL SELECT 'gold', * FROM (WITH ${gold_suite} ${suite_offences})

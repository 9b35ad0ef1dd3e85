WITH bronze_claims AS (FROM claims), bronze_members AS (FROM members), bronze_providers AS (FROM providers)
FROM (${bronze_gate})

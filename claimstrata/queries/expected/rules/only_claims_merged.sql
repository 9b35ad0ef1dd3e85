-- Names bronze as it is after the claim deliveries alone.
bronze_claims AS (FROM bronze_merge_claims), bronze_members AS (FROM members), bronze_providers AS (FROM providers)

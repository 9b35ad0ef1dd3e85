-- Names bronze as it is after all deliveries.
bronze_claims AS (FROM bronze_merge_claims),
bronze_members AS (FROM bronze_merge_members),
bronze_providers AS (FROM bronze_merge_providers)

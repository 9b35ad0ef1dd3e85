-- Names bronze as it is after the daily run `today`.
bronze_claims AS (SELECT unnest(entry, recursive := true) FROM claims_by_run WHERE run = today.run),
bronze_members AS (SELECT unnest(entry, recursive := true) FROM members_by_run WHERE run = today.run),
bronze_providers AS (SELECT unnest(entry, recursive := true) FROM providers_by_run WHERE run = today.run)

WITH bronze_claims AS (
    FROM claims ANTI JOIN claim_deliveries USING (claim_id)
    UNION ALL BY NAME
    FROM stream_claims_upsert
), bronze_members AS (FROM members), bronze_providers AS (FROM providers), silver AS (${member_claims})
SELECT * EXCLUDE (source_max_last_touched_at) FROM (${monthly_cost})

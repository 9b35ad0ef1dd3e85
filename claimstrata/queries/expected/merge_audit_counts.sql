WITH received AS (
    SELECT 'claims' AS dataset, claim_id AS id, delivered_at FROM claim_deliveries
    UNION ALL SELECT 'members', member_id, delivered_at FROM member_deliveries
    UNION ALL SELECT 'providers', provider_id, delivered_at FROM provider_deliveries
), states AS (
    SELECT 'claims' AS dataset, id, run, replaced IS NOT NULL AS updated FROM claims_by_run
    UNION ALL SELECT 'members', id, run, replaced IS NOT NULL FROM members_by_run
    UNION ALL SELECT 'providers', id, run, replaced IS NOT NULL FROM providers_by_run
), outcomes AS (
    SELECT dataset, id, run, bool_or(updated) AS updated, run = min(run) OVER (PARTITION BY dataset, id) AS inserted
    FROM states
    GROUP BY 1, 2, 3
)
SELECT
    dataset, delivered_at, count(*) AS rows_received, count(*) - count(id) AS null_key_rows,
    count(id) - count(DISTINCT id) AS superseded_rows,
    count(DISTINCT id) FILTER (inserted) AS inserted_keys,
    count(DISTINCT id) FILTER (updated) AS updated_keys,
    count(DISTINCT id) FILTER (NOT inserted AND NOT updated) AS unchanged_keys
FROM received JOIN daily_runs USING (delivered_at) LEFT JOIN outcomes USING (dataset, id, run)
GROUP BY 1, 2

SELECT
    dataset, id AS business_key, count(*) AS row_count, count(DISTINCT record) AS version_count,
    max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'claims' AS dataset, id, to_json(record) AS record, ingested_at FROM (SELECT ${claim_entry}, ingested_at FROM claims)
    UNION ALL SELECT 'members', id, to_json(record), ingested_at FROM (SELECT ${member_entry}, ingested_at FROM members)
    UNION ALL SELECT 'providers', id, to_json(record), ingested_at FROM (SELECT ${provider_entry}, ingested_at FROM providers)
)
WHERE id IS NOT NULL
GROUP BY 1, 2
HAVING row_count > 1

WITH landed AS (
    SELECT 'claims' AS feed, source_file, claim_id AS id, ${claim_hash} AS record_hash, delivered_at FROM csv_scan_claims
    UNION ALL
    SELECT feed, source_file, fields[1], apply([list_resize(fields, width)], ${hash_of_fields})[1], delivered_at
    FROM data_lines JOIN (VALUES ('members', 7), ('providers', 6)) AS layouts(feed, width) USING (feed)
)
SELECT
    feed AS record_source, source_file, count(*) AS row_count, count(*) - count(id) AS null_key_rows,
    count(DISTINCT record_hash) AS distinct_records, max(delivered_at) AS ingested_at
FROM landed
GROUP BY 1, 2

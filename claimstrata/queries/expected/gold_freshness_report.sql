WITH gold AS (
    SELECT claim_month, sum(total_claims) AS claims, max(source_max_last_touched_at) AS touched_at
    FROM gold_refresh_from_manifest
    GROUP BY 1
)
SELECT
    coalesce(silver.claim_month, gold.claim_month) AS claim_month,
    count(claim_id) AS silver_rows, coalesce(max(claims), 0)::BIGINT AS gold_claims,
    max(last_touched_at) AS silver_touched_at, max(touched_at) AS gold_touched_at,
    count(claim_id) FILTER (touched_at IS NULL OR last_touched_at > touched_at) AS unpublished_rows,
    unpublished_rows > 0 OR silver_rows != gold_claims AS is_stale
FROM silver_incremental_merge AS silver
FULL JOIN gold ON silver.claim_month IS NOT DISTINCT FROM gold.claim_month
GROUP BY 1

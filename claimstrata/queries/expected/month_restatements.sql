WITH sides AS (
    SELECT
        claim_month, plan_id, count(*) FILTER (is_before) AS claims_before, count(*) FILTER (NOT is_before) AS claims_after,
        coalesce(round(sum(paid) FILTER (is_before), 2), 0) AS earlier,
        coalesce(round(sum(paid) FILTER (NOT is_before), 2), 0) AS later
    FROM (
        SELECT *, ${exact_amounts}, true AS is_before FROM silver_member_claims
        UNION ALL
        SELECT *, ${exact_amounts}, false FROM silver_incremental_merge
    )
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (earlier, later),
    earlier::DOUBLE AS paid_before, later::DOUBLE AS paid_after, (later - earlier)::DOUBLE AS paid_change
FROM sides
WHERE claims_before != claims_after OR earlier != later

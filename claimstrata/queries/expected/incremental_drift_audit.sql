WITH differing AS (
    (FROM silver_incremental_merge EXCEPT ALL FROM silver_incremental_with_deletes)
    UNION ALL
    (FROM silver_incremental_with_deletes EXCEPT ALL FROM silver_incremental_merge)
), totals AS (
    SELECT
        claim_id, count(*) FILTER (side = 1) AS stored_rows, count(*) FILTER (side = -1) AS rebuilt_rows,
        round(sum(side * paid), 2)::DOUBLE AS paid_difference
    FROM (
        SELECT claim_id, ${exact_amounts}, 1 AS side FROM silver_incremental_merge
        UNION ALL
        SELECT claim_id, ${exact_amounts}, -1 FROM silver_incremental_with_deletes
    )
    GROUP BY 1
)
SELECT
    claim_id, CASE 0 WHEN rebuilt_rows THEN 'stale' WHEN stored_rows THEN 'missing' ELSE 'different' END AS drift,
    stored_rows, rebuilt_rows, paid_difference
FROM totals SEMI JOIN differing USING (claim_id)

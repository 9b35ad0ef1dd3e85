-- Bronze claims after each daily run.
WITH runs AS (FROM daily_runs),
stored AS (SELECT ${claim_entry}, ingested_at, record_source FROM claims),
delivered AS (SELECT ${claim_entry}, line_no, delivered_at, 'claims' AS record_source FROM claim_deliveries)
FROM (${merge_run_by_run})

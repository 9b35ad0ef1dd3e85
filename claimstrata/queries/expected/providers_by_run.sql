-- Bronze providers after each daily run.
WITH runs AS (FROM daily_runs),
stored AS (SELECT ${provider_entry}, ingested_at, record_source FROM providers),
delivered AS (SELECT ${provider_entry}, line_no, delivered_at, 'providers' AS record_source FROM provider_deliveries)
FROM (${merge_run_by_run})

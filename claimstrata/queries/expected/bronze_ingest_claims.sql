WITH runs AS (FROM line_runs),
delivered AS (SELECT ${claim_entry}, line_no, delivered_at, 'claims' AS record_source FROM csv_scan_claims),
stored AS (SELECT *, delivered_at AS ingested_at FROM delivered WHERE false)
SELECT unnest(entry, recursive := true) FROM (${merge_run_by_run}) WHERE is_final

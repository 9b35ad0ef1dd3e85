-- Bronze members after each daily run.
WITH runs AS (FROM daily_runs),
stored AS (SELECT ${member_entry}, ingested_at, record_source FROM members),
delivered AS (SELECT ${member_entry}, line_no, delivered_at, 'members' AS record_source FROM member_deliveries)
FROM (${merge_run_by_run})

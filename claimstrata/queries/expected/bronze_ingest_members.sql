WITH runs AS (FROM line_runs),
scanned AS (
    SELECT
        * EXCLUDE (fields), fields[1] AS member_id, fields[2] AS full_name, fields[3] AS date_of_birth,
        fields[4] AS gender, fields[5] AS city, fields[6] AS state, fields[7] AS plan_id
    FROM data_lines
    WHERE feed = 'members'
),
delivered AS (SELECT ${member_entry}, line_no, delivered_at, feed AS record_source FROM scanned),
stored AS (SELECT *, delivered_at AS ingested_at FROM delivered WHERE false)
SELECT unnest(entry, recursive := true) FROM (${merge_run_by_run}) WHERE is_final

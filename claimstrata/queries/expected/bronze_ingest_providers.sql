WITH runs AS (FROM line_runs),
scanned AS (
    SELECT
        * EXCLUDE (fields), fields[1] AS provider_id, fields[2] AS provider_name, fields[3] AS specialty,
        fields[4] AS npi, fields[5] AS city, fields[6] AS state
    FROM data_lines
    WHERE feed = 'providers'
),
delivered AS (SELECT ${provider_entry}, line_no, delivered_at, feed AS record_source FROM scanned),
stored AS (SELECT *, delivered_at AS ingested_at FROM delivered WHERE false)
SELECT unnest(entry, recursive := true) FROM (${merge_run_by_run}) WHERE is_final

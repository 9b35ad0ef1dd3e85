WITH lines_read AS (SELECT fields, source_file, delivered_at AS ingested_at, feed AS record_source FROM data_lines),
bronze_claims AS (SELECT *, delivered_at AS ingested_at, 'claims' AS record_source FROM csv_scan_claims),
bronze_members AS (
    SELECT
        fields[1] AS member_id, fields[2] AS full_name, fields[3] AS date_of_birth, fields[4] AS gender,
        fields[5] AS city, fields[6] AS state, fields[7] AS plan_id, * EXCLUDE (fields)
    FROM lines_read
    WHERE record_source = 'members'
), bronze_providers AS (
    SELECT
        fields[1] AS provider_id, fields[2] AS provider_name, fields[3] AS specialty, fields[4] AS npi,
        fields[5] AS city, fields[6] AS state, * EXCLUDE (fields)
    FROM lines_read
    WHERE record_source = 'providers'
), silver AS (FROM silver_of_lines),
outcomes AS (
    SELECT
        layer, dataset, list_position(['bronze', 'silver', 'gold'], layer) AS place,
        IF(bool_and(success), 'passed', 'failed') AS status, count(*) FILTER (NOT success) AS failed_rules,
        coalesce(string_agg(DISTINCT rule_type, ',' ORDER BY rule_type) FILTER (NOT success), '') AS failed_rule_types
    FROM (FROM (${bronze_gate}) UNION ALL FROM (${silver_gate}) UNION ALL FROM (${gold_gate}))
    GROUP BY 1, 2
), calls AS (
    SELECT 'all' AS selected_layer, *, place > min(place) FILTER (status = 'failed') OVER () AS skipped FROM outcomes
    UNION ALL
    SELECT layer, *, false FROM outcomes WHERE layer != 'bronze'
)
SELECT
    selected_layer, layer, dataset, IF(skipped, 'skipped', status) AS status,
    IF(skipped, NULL, failed_rules) AS failed_rules, IF(skipped, NULL, failed_rule_types) AS failed_rule_types
FROM calls

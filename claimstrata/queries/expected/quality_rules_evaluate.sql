WITH counts AS (
    SELECT
        rule_id,
        (
            SELECT coalesce(sum(row_count), 0) FROM landed_values
            WHERE dataset = rule.dataset AND column_name = 'source_file'
        )::BIGINT AS element_count,
        CASE rule_type
            WHEN 'columns_match' THEN (names != entries)::INT
            WHEN 'contains_set' THEN list_unique(entries) - (
                SELECT count(*) FROM landed_values
                WHERE dataset = rule.dataset AND column_name = rule.column_name AND list_contains(entries, cell)
            )
            ELSE (SELECT coalesce(sum(row_count), 0) FROM offending_values WHERE rule_id = rule.rule_id)
        END::BIGINT AS unexpected_count
    FROM usable_rules AS rule
)
SELECT
    rule_id, dataset, column_name, rule_type, element_count, unexpected_count,
    coalesce(unexpected_count = 0, false) AS success
FROM quality_rules LEFT JOIN counts USING (rule_id)

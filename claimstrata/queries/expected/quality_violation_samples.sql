SELECT
    rule_id,
    (row_number() OVER (PARTITION BY rule_id ORDER BY row_count DESC, number_value, text_value))::INT AS value_rank,
    text_value, number_value, row_count
FROM (
    SELECT
        *, IF(rule_type = 'between', NULL, cell) AS text_value, IF(rule_type = 'between', cell, NULL)::DOUBLE AS number_value
    FROM offending_values
    WHERE rule_type != 'not_null'
)
QUALIFY value_rank <= 20

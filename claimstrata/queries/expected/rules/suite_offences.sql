-- The twenty most frequent values of `cells` that break each rule of `suite`.
SELECT
    dataset, rule_type, column_name,
    (row_number() OVER (rule ORDER BY row_count DESC, number_value, text_value))::INTEGER AS value_rank,
    text_value, number_value, row_count, (sum(row_count) OVER rule)::BIGINT AS unexpected_count
FROM (
    SELECT
        dataset, rule_type, column_name, IF(rule_type = 'between', NULL, cell) AS text_value,
        IF(rule_type = 'between', try_cast(cell AS DOUBLE), NULL) AS number_value, count(*) AS row_count
    FROM (SELECT *, unnest(column_names) AS column_name FROM (SELECT *, unnest(datasets) AS dataset FROM suite))
    JOIN cells USING (dataset, column_name)
    WHERE CASE rule_type
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'between' THEN try_cast(cell AS DOUBLE) < try_cast(split_part(argument, ' to ', 1) AS DOUBLE)
            OR try_cast(cell AS DOUBLE) > try_cast(split_part(argument, ' to ', 2) AS DOUBLE)
        ELSE rule_type IN ('in_set', 'regex') AND NOT regexp_full_match(cell, argument)
    END
    GROUP BY ALL
)
WINDOW rule AS (PARTITION BY dataset, rule_type, column_name)
QUALIFY value_rank <= 20

-- The outcome of `suite` (datasets, rule_type, column_names, argument) on `cells`. The argument is a pattern
-- that a whole value must match, or for `between` a lower and possibly an upper bound.
SELECT *, unexpected_count = 0 AS success
FROM (
    SELECT
        rule.dataset, rule_type, rule.column_name,
        count(cells.dataset) // greatest(count(DISTINCT cells.column_name), 1) AS element_count,
        CASE rule_type
            WHEN 'columns_match' THEN 0
            WHEN 'not_null' THEN count(cells.dataset) - count(cell)
            WHEN 'contains_set' THEN (count(*) FILTER (cell = argument) = 0)::BIGINT
            WHEN 'between' THEN count(*) FILTER (
                try_cast(cell AS DOUBLE) < try_cast(split_part(argument, ' to ', 1) AS DOUBLE)
                OR try_cast(cell AS DOUBLE) > try_cast(split_part(argument, ' to ', 2) AS DOUBLE)
            )
            ELSE count(*) FILTER (rule_type IN ('in_set', 'regex') AND NOT regexp_full_match(cell, argument))
        END AS unexpected_count
    FROM (SELECT *, unnest(column_names) AS column_name FROM (SELECT *, unnest(datasets) AS dataset FROM suite)) AS rule
    LEFT JOIN cells ON cells.dataset = rule.dataset AND rule.column_name IN (cells.column_name, '*')
    GROUP BY 1, 2, 3
)

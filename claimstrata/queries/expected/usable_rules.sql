-- The user's rules that can be applied, with their non-null entries and their table's columns.
WITH described AS (
    SELECT 'claims' AS dataset, list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE claims)
    UNION ALL SELECT 'members', list(column_name), list(column_type) FROM (DESCRIBE members)
    UNION ALL SELECT 'providers', list(column_name), list(column_type) FROM (DESCRIBE providers)
), typed AS (
    SELECT
        * REPLACE (nullif(min_value, 'NaN'::DOUBLE) AS min_value, nullif(max_value, 'NaN'::DOUBLE) AS max_value),
        types[list_position(names, column_name)] AS column_type,
        [entry FOR entry IN value_set IF entry IS NOT NULL] AS entries
    FROM quality_rules JOIN described USING (dataset)
)
FROM typed
WHERE CASE
    WHEN rule_type = 'columns_match' THEN entries IS NOT NULL
    WHEN rule_type = 'not_null' THEN column_type IS NOT NULL
    WHEN rule_type = 'between' THEN column_type = 'DOUBLE' AND coalesce(min_value, max_value) IS NOT NULL
    WHEN rule_type = 'regex' THEN column_type = 'VARCHAR' AND try(regexp_matches('', regex)) IS NOT NULL
    WHEN rule_type IN ('in_set', 'contains_set') THEN column_type = 'VARCHAR' AND entries IS NOT NULL
END

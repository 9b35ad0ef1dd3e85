-- How often each value, as text, occurs in each column of the landed tables.
SELECT dataset, column_name, cell, count(*) AS row_count
FROM (
    (WITH checked AS (FROM claims) SELECT 'claims' AS dataset, * ${cells})
    UNION ALL (WITH checked AS (FROM members) SELECT 'members', * ${cells})
    UNION ALL (WITH checked AS (FROM providers) SELECT 'providers', * ${cells})
)
GROUP BY ALL

-- All of `bronze_providers`, standardized.
SELECT * REPLACE (
    apply([specialty], ${title_case})[1] AS specialty,
    apply([city], ${title_case})[1] AS city,
    upper(trim(state, ' ')) AS state
)
FROM bronze_providers

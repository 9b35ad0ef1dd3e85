-- All of `bronze_members`, typed and standardized.
SELECT * REPLACE (
    apply([date_of_birth], ${date_from_text})[1] AS date_of_birth,
    apply([city], ${title_case})[1] AS city,
    upper(trim(state, ' ')) AS state
)
FROM bronze_members

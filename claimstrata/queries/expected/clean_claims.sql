WITH bronze_claims AS (FROM claims)
FROM (${standard_claims}) WHERE ${is_valid}

-- All of `bronze_claims`, typed and standardized.
SELECT * REPLACE (
    apply([service_date], ${date_from_text})[1] AS service_date,
    IF(isfinite(billed_amount), billed_amount, NULL) AS billed_amount,
    upper(trim(claim_status, ' ')) AS claim_status
)
FROM bronze_claims

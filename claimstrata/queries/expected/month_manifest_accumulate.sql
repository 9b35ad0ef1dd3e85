SELECT
    claim_month,
    claim_month IN (FROM pending_months) AS was_pending,
    claim_month IN (FROM corrected_months) AS added_by_run
FROM (FROM pending_months UNION FROM corrected_months)

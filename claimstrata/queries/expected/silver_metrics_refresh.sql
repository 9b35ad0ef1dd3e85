WITH silver AS (FROM corrected_silver)
SELECT *, claim_month IN (FROM corrected_months) AS refreshed FROM (${quality_metrics}) WHERE claim_month IS NOT NULL

SELECT diagnosis_code, procedure_code, count(*) AS approx_claim_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM clean_claims
WHERE diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY 1, 2
QUALIFY approx_claim_count * 1000 >= total_rows

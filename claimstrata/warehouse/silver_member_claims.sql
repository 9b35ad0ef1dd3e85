-- Every valid claim with its member, its provider and the derived measures.
-- Unlike in the stored silver table, claim_month is a timestamp, as warehouses truncate dates to.
SELECT
    claim.claim_id,
    member_id,
    insured.full_name AS member_name,
    try_to_date(insured.date_of_birth) AS date_of_birth,
    insured.gender,
    initcap(trim(insured.city)) AS member_city,
    upper(trim(insured.state)) AS member_state,
    insured.plan_id,
    provider_id,
    practice.provider_name,
    initcap(trim(practice.specialty)) AS provider_specialty,
    practice.npi,
    initcap(trim(practice.city)) AS provider_city,
    upper(trim(practice.state)) AS provider_state,
    try_to_date(claim.service_date) AS service_date,
    trunc(try_to_date(claim.service_date), 'month')::TIMESTAMP_NTZ AS claim_month,
    claim.diagnosis_code,
    claim.procedure_code,
    upper(trim(claim.claim_status)) AS claim_status,
    IF(abs(claim.billed_amount) < double('inf'), claim.billed_amount, NULL) AS billed_amount,
    claim.paid_amount,
    round(
        claim.billed_amount::DECIMAL(37, 16) - claim.paid_amount::DECIMAL(37, 16), 2
    )::DOUBLE AS patient_responsibility,
    claim.paid_amount >= 200 AS is_high_cost_claim,
    claim.source_file,
    claim.ingested_at,
    greatest(
        nvl(claim.ingested_at, TIMESTAMP_NTZ '1900-01-01'),
        nvl(insured.ingested_at, TIMESTAMP_NTZ '1900-01-01'),
        nvl(practice.ingested_at, TIMESTAMP_NTZ '1900-01-01')
    ) AS last_touched_at,
    claim.record_source
FROM bronze_claims AS claim
LEFT JOIN bronze_members AS insured USING (member_id)
LEFT JOIN bronze_providers AS practice USING (provider_id)
WHERE claim.claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
    AND claim.paid_amount >= 0 AND claim.paid_amount < double('inf')

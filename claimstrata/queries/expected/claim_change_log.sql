SELECT
    id AS claim_id, entry.ingested_at AS delivered_at, entry.source_file,
    concat_ws(
        ',',
        IF(old.member_id IS DISTINCT FROM new.member_id, 'member_id', NULL),
        IF(old.provider_id IS DISTINCT FROM new.provider_id, 'provider_id', NULL),
        IF(old.service_date IS DISTINCT FROM new.service_date, 'service_date', NULL),
        IF(old.diagnosis_code IS DISTINCT FROM new.diagnosis_code, 'diagnosis_code', NULL),
        IF(old.procedure_code IS DISTINCT FROM new.procedure_code, 'procedure_code', NULL),
        IF(old.billed_amount IS DISTINCT FROM new.billed_amount, 'billed_amount', NULL),
        IF(old.paid_amount IS DISTINCT FROM new.paid_amount, 'paid_amount', NULL),
        IF(old.claim_status IS DISTINCT FROM new.claim_status, 'claim_status', NULL)
    ) AS changed_columns,
    old.paid_amount AS old_paid_amount, new.paid_amount AS new_paid_amount,
    old.claim_status AS old_claim_status, new.claim_status AS new_claim_status
FROM (SELECT *, replaced AS old, entry.record AS new FROM claims_by_run WHERE replaced IS NOT NULL)

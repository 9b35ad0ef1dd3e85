-- The silver rows of `bronze_claims`, `bronze_members` and `bronze_providers`.
SELECT
    claim_id, member_id, full_name AS member_name, date_of_birth, gender, m.city AS member_city,
    m.state AS member_state, plan_id, provider_id, provider_name, specialty AS provider_specialty, npi,
    p.city AS provider_city, p.state AS provider_state, service_date,
    date_trunc('month', service_date)::DATE AS claim_month, diagnosis_code, procedure_code, claim_status,
    billed_amount, paid_amount, round(billed - paid, 2)::VARCHAR::DOUBLE AS patient_responsibility,
    paid >= 200 AS is_high_cost_claim, c.source_file, c.ingested_at,
    list_max([coalesce(landed, '1900-01-01') FOR landed IN [c.ingested_at, m.ingested_at, p.ingested_at]])
        AS last_touched_at,
    c.record_source
FROM (SELECT *, ${exact_amounts} FROM (${standard_claims}) WHERE ${is_valid}) AS c
LEFT JOIN (${standard_members}) AS m USING (member_id)
LEFT JOIN (${standard_providers}) AS p USING (provider_id)

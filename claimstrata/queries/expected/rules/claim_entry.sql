-- A claim row in the shape that all feeds share.
claim_id AS id,
struct_pack(
    claim_id, member_id, provider_id, service_date, diagnosis_code, procedure_code, billed_amount, paid_amount,
    claim_status
) AS record,
source_file, ${claim_hash} AS record_hash

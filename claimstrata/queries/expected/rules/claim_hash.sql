-- The record hash of a claim row.
apply(
    [[claim_id, member_id, provider_id, service_date, diagnosis_code, procedure_code]
        || apply([billed_amount, paid_amount], ${amount_as_text}) || [claim_status]],
    ${hash_of_fields}
)[1]

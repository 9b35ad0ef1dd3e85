SELECT
    source_file, line_no, claim_id, claim.member_id, delivered_at, known.version_no AS member_version,
    known.plan_id AS plan_at_arrival, today.plan_id AS current_plan
FROM claim_deliveries AS claim
LEFT JOIN member_history_versions AS known
    ON known.member_id = claim.member_id
    AND known.valid_from <= delivered_at AND delivered_at < coalesce(known.valid_to, 'infinity')
LEFT JOIN member_history_versions AS today ON today.member_id = claim.member_id AND today.is_current

SELECT
    *,
    concat_ws(
        ',',
        IF(claim_id IS NULL, 'missing_claim_id', NULL),
        IF(member_id IS NULL, 'missing_member_id', NULL),
        IF(provider_id IS NULL, 'missing_provider_id', NULL),
        IF(isfinite(paid_amount), IF(paid_amount < 0, 'negative_paid_amount', NULL), 'missing_paid_amount')
    ) AS reasons
FROM claims
WHERE NOT ${is_valid}

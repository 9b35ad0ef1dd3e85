-- Whether cleaning keeps a claim row.
coalesce(
    claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
        AND isfinite(paid_amount) AND paid_amount >= 0,
    false
)

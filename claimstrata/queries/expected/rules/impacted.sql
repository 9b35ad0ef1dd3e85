-- The claims of the three bronze tables that were touched after the mark of the first silver build.
SELECT
    claim_id,
    coalesce(claim_at > mark, mark IS NULL) AS claim_changed,
    coalesce(member_at > mark, false) AS member_changed,
    coalesce(provider_at > mark, false) AS provider_changed
FROM (SELECT *, (SELECT max(last_touched_at) FROM silver_member_claims) AS mark FROM (${claim_touches}))
WHERE claim_changed OR member_changed OR provider_changed

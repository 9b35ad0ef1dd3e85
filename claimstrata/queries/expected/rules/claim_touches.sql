-- Per claim id of `bronze_claims`, when one of its rows, its members and its providers last landed.
SELECT claim_id, max(c.ingested_at) AS claim_at, max(m.ingested_at) AS member_at, max(p.ingested_at) AS provider_at
FROM bronze_claims AS c
LEFT JOIN bronze_members AS m USING (member_id)
LEFT JOIN bronze_providers AS p USING (provider_id)
WHERE claim_id IS NOT NULL
GROUP BY 1

-- The claims that the claim deliveries alone impact.
WITH ${only_claims_merged}
${impacted}

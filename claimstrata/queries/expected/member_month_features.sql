WITH looking_back AS (
    SELECT this.claim_month, past.* EXCLUDE (claim_month), date_diff('month', past.claim_month, this.claim_month) AS back
    FROM (SELECT DISTINCT member_id, claim_month FROM exact_claims) AS this
    JOIN exact_claims AS past ON past.member_id = this.member_id AND past.claim_month <= this.claim_month
)
SELECT
    member_id, claim_month,
    count(*) FILTER (back = 0) AS claim_count, round(sum(paid) FILTER (back = 0), 2)::DOUBLE AS paid_amount,
    count(*) FILTER (back < 12) AS claims_12m, round(sum(paid) FILTER (back < 12), 2)::DOUBLE AS paid_12m,
    count(*) FILTER (back < 12 AND claim_status = 'DENIED') AS denied_12m,
    count(*) FILTER (back < 12 AND paid >= 200) AS high_cost_12m,
    count(DISTINCT provider_id) FILTER (back < 12) AS providers_12m,
    count(DISTINCT diagnosis_code) FILTER (back < 12) AS diagnoses_12m,
    min(nullif(back, 0))::INT AS months_since_previous
FROM looking_back
GROUP BY 1, 2

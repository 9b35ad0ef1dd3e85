WITH enrolled AS (
    SELECT DISTINCT
        member_id, plan_id, gender,
        IF(date_of_birth <= '2025-12-31', least(date_sub('year', date_of_birth, DATE '2025-12-31') // 10 * 10, 90), NULL)::INT
            AS age_band
    FROM clean_members
    WHERE member_id IS NOT NULL
)
SELECT
    plan_id, gender, age_band, count(DISTINCT member_id) AS member_count,
    count(DISTINCT member_id) FILTER (claim_id IS NOT NULL) AS members_with_claims, count(claim_id) AS claim_count,
    coalesce(round(sum(paid), 2), 0)::DOUBLE AS total_paid_amount,
    1000 * claim_count / member_count AS claims_per_1000_members, total_paid_amount / member_count AS paid_per_member
FROM enrolled LEFT JOIN (FROM exact_claims WHERE year(service_date) = 2025) USING (member_id)
GROUP BY 1, 2, 3

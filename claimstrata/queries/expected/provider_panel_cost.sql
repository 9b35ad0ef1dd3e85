WITH dated AS (SELECT *, year(service_date)::INTEGER AS service_year FROM exact_claims WHERE service_date IS NOT NULL),
panels AS (
    SELECT member_id, service_year, provider_id AS main_provider FROM dated GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY member_id, service_year ORDER BY count(DISTINCT service_date) DESC, max(service_date) DESC, provider_id
    ) = 1
)
SELECT
    main_provider AS provider_id, service_year, count(DISTINCT member_id) AS panel_members, count(*) AS claim_count,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount,
    round(sum(IF(dated.provider_id = main_provider, 0, paid)), 2)::DOUBLE AS outside_paid_amount,
    total_paid_amount / panel_members AS paid_per_member
FROM dated JOIN panels USING (member_id, service_year)
GROUP BY 1, 2

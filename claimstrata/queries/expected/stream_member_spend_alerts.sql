SELECT
    member_id, service_year, min(service_date) FILTER (round(so_far, 2) >= 5000) AS crossed_on, count(*) AS claim_count,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount
FROM (
    SELECT
        *, year(service_date)::INT AS service_year,
        sum(paid) OVER (PARTITION BY member_id, service_year ORDER BY service_date) AS so_far
    FROM exact_claims
    WHERE service_date IS NOT NULL
)
GROUP BY 1, 2
HAVING total_paid_amount >= 5000

WITH paused AS (
    SELECT *, service_date - lag(service_date) OVER (PARTITION BY member_id ORDER BY service_date) AS pause
    FROM exact_claims
    WHERE service_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 30) OVER (PARTITION BY member_id ORDER BY service_date) AS episode
    FROM paused
)
SELECT
    member_id, episode::INT AS episode_no, min(service_date) AS start_date, max(service_date) AS end_date,
    count(*) AS claim_count, count(DISTINCT provider_id) AS distinct_providers,
    round(sum(paid), 2)::DOUBLE AS total_paid_amount
FROM numbered
GROUP BY 1, 2

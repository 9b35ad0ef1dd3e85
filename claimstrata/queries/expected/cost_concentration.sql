WITH ranked AS (
    SELECT
        year(service_date)::INT AS service_year, round(sum(paid), 2) AS spent,
        row_number() OVER (PARTITION BY service_year ORDER BY spent DESC) AS place,
        count(*) OVER (PARTITION BY service_year) AS everyone, sum(spent) OVER (PARTITION BY service_year) AS everything
    FROM exact_claims
    WHERE service_date IS NOT NULL
    GROUP BY service_year, member_id
)
SELECT
    service_year, top_percent, count(*) AS member_count, sum(spent)::DOUBLE AS total_paid_amount,
    min(spent)::DOUBLE AS lowest_member_paid, total_paid_amount / nullif(max(everything), 0)::DOUBLE AS paid_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS top_percent FROM ranked)
WHERE (place - 1) * 100 < everyone * top_percent
GROUP BY 1, 2

-- The runs that merge the typed deliveries, numbered from 1.
SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS run
FROM (
    SELECT delivered_at FROM claim_deliveries
    UNION SELECT delivered_at FROM member_deliveries
    UNION SELECT delivered_at FROM provider_deliveries
)

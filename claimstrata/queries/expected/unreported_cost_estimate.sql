WITH cells AS (
    SELECT
        claim_month, lag_months, paid_amount::DECIMAL(28, 2) AS paid,
        date_diff('month', claim_month, max(claim_month + to_months(lag_months)) OVER ())::INT AS age_months
    FROM claim_lag_triangle
    WHERE lag_months <= 12
), factors AS (
    SELECT
        step,
        sum(paid) FILTER (lag_months <= step + 1)::DOUBLE / nullif(sum(paid) FILTER (lag_months <= step), 0)::DOUBLE AS factor
    FROM range(12) AS steps(step) JOIN cells ON age_months > step
    GROUP BY 1
)
SELECT *, reported_paid_amount * development_factor AS estimated_final_paid_amount
FROM (
    SELECT
        claim_month, age_months, sum(paid)::DOUBLE AS reported_paid_amount,
        (SELECT coalesce(product(factor), 1) FROM factors WHERE step >= age_months) AS development_factor
    FROM cells
    GROUP BY 1, 2
)

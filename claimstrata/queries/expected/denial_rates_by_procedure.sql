SELECT
    plan_id, procedure_code, count(*) AS decided_claims, count(*) FILTER (denied) AS denied_claims,
    coalesce(round(sum(billed) FILTER (denied), 2), 0)::DOUBLE AS denied_billed_amount,
    avg(denied::INT) AS denial_rate, max(overall) AS all_plans_denial_rate
FROM (
    SELECT *, claim_status = 'DENIED' AS denied, avg(denied::INT) OVER (PARTITION BY procedure_code) AS overall
    FROM exact_silver
    WHERE claim_status IN ('PAID', 'DENIED')
)
GROUP BY 1, 2

WITH bronze_claims AS (FROM claims)
SELECT
    ingested_at::DATE AS ingest_date, count(*) AS row_count, count(*) FILTER (NOT ${is_valid}) AS rejected_rows,
    count(*) - count(service_date) AS undated_rows,
    count(*) FILTER (claim_status NOT IN ('PAID', 'DENIED', 'PENDING')) AS unknown_status_rows,
    count(*) FILTER (ingested_at::DATE - service_date > 90) AS late_rows, rejected_rows * 20 > row_count AS alert
FROM (${standard_claims})
GROUP BY 1

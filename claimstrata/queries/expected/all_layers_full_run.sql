WITH silver AS (FROM silver_of_lines)
${monthly_cost}

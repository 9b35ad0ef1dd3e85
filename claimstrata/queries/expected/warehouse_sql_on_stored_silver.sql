WITH silver AS (FROM silver_incremental_merge)
${provider_summary}

-- Missing ids, names, registry numbers and states of the landed providers, per specialty as it was sent.
SELECT
    specialty,
    count(*) AS provider_count,
    count(*) - count(provider_id) AS missing_provider_id_count,
    count(*) - count_if(trim(provider_name) != '') AS missing_provider_name_count,
    count(*) - count_if(trim(npi) != '') AS missing_npi_count,
    count(*) - count_if(trim(state) != '') AS missing_state_count
FROM bronze_providers
GROUP BY ALL
ORDER BY 1

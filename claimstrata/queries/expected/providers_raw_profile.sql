SELECT
    specialty, count(*) AS provider_count,
    count(*) FILTER (provider_id IS NULL) AS missing_provider_id_count,
    count(*) FILTER (coalesce(provider_name, '') SIMILAR TO ' *') AS missing_provider_name_count,
    count(*) FILTER (coalesce(npi, '') SIMILAR TO ' *') AS missing_npi_count,
    count(*) FILTER (coalesce(state, '') SIMILAR TO ' *') AS missing_state_count
FROM providers
GROUP BY 1

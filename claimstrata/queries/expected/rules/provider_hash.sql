-- The record hash of a provider row.
apply([[provider_id, provider_name, specialty, npi, city, state]], ${hash_of_fields})[1]

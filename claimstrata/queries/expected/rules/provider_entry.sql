-- A provider row in the shape that all feeds share.
provider_id AS id,
struct_pack(provider_id, provider_name, specialty, npi, city, state) AS record,
source_file, ${provider_hash} AS record_hash

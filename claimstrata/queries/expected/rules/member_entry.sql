-- A member row in the shape that all feeds share.
member_id AS id,
struct_pack(member_id, full_name, date_of_birth, gender, city, state, plan_id) AS record,
source_file, ${member_hash} AS record_hash

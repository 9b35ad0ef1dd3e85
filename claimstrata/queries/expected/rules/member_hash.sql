-- The record hash of a member row.
apply([[member_id, full_name, date_of_birth, gender, city, state, plan_id]], ${hash_of_fields})[1]

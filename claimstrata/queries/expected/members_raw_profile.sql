SELECT
    plan_id, count(*) AS member_count,
    count(*) FILTER (member_id IS NULL) AS missing_member_id_count,
    count(*) FILTER (coalesce(full_name, '') SIMILAR TO ' *') AS missing_full_name_count,
    count(*) FILTER (date_of_birth IS NULL) AS missing_date_of_birth_count,
    count(*) FILTER (coalesce(state, '') SIMILAR TO ' *') AS missing_state_count
FROM members
GROUP BY 1

-- Missing ids, names, birth dates and states of the landed members, per plan.
SELECT
    plan_id,
    count(*) AS member_count,
    count(*) - count(member_id) AS missing_member_id_count,
    count(*) - count_if(trim(full_name) != '') AS missing_full_name_count,
    count(*) - count(date_of_birth) AS missing_date_of_birth_count,
    count(*) - count_if(trim(state) != '') AS missing_state_count
FROM bronze_members
GROUP BY ALL
ORDER BY 1

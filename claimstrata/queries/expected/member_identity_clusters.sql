WITH RECURSIVE known AS (
    SELECT member_id, nullif(lower(trim(full_name, ' ')), '') AS name, apply([date_of_birth], ${date_from_text})[1] AS born
    FROM (FROM members UNION ALL BY NAME FROM member_deliveries)
    WHERE member_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.member_id AS near, b.member_id AS far FROM known AS a JOIN known AS b USING (name, born)
), reached AS (
    SELECT member_id, member_id AS near FROM known
    UNION
    SELECT member_id, far FROM reached JOIN links USING (near)
)
SELECT member_id, min(near) AS person_id, count(*) AS id_count FROM reached GROUP BY 1

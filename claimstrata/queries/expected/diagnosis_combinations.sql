WITH has AS (
    SELECT DISTINCT member_id, upper(trim(diagnosis_code, ' ')) AS code FROM clean_claims WHERE code != ''
), common AS (
    SELECT *, count(DISTINCT member_id) OVER () AS everyone, count(*) OVER (PARTITION BY code) / everyone AS share
    FROM has
    QUALIFY count(*) OVER (PARTITION BY code) * 50 >= everyone
), pairs AS (
    SELECT member_id, a.everyone, a.code AS code_1, b.code AS code_2, a.share * b.share AS chance
    FROM common AS a JOIN common AS b USING (member_id)
    WHERE a.code < b.code
), sets AS (
    SELECT everyone, code_1, code_2, NULL AS code_3, chance FROM pairs
    UNION ALL
    SELECT pairs.everyone, code_1, code_2, code, chance * share FROM pairs JOIN common USING (member_id) WHERE code > code_2
)
SELECT code_1, code_2, code_3, count(*) AS member_count, member_count / everyone AS support, support / max(chance) AS lift
FROM sets
GROUP BY code_1, code_2, code_3, everyone
HAVING member_count >= 5 AND member_count * 50 >= everyone

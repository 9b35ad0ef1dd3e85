WITH bronze_members AS (FROM members)
${standard_members}

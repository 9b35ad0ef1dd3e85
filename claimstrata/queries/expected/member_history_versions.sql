WITH observed AS (
    SELECT * FROM (
        SELECT ${member_entry}, coalesce(ingested_at, '1900-01-01') AS valid_from FROM members
        UNION ALL BY NAME
        SELECT ${member_entry}, delivered_at AS valid_from, source_file AS delivered_in, line_no FROM member_deliveries
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, valid_from ORDER BY delivered_in DESC NULLS LAST, line_no DESC, record_hash DESC
    ) = 1
), versions AS (
    SELECT * FROM observed QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT
    id AS member_id, (row_number() OVER in_time)::INT AS version_no, record.* EXCLUDE (member_id), valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)

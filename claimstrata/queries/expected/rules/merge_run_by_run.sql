-- The table `stored` after each of the `runs`, as the rows of `delivered` are merged one delivery at a time.
-- `replaced` is the record that a run has just overwritten.
WITH RECURSIVE counted AS (
    SELECT run, id, struct_pack(record, source_file, record_hash, ingested_at := delivered_at, record_source) AS entry
    FROM delivered JOIN runs USING (delivered_at)
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id, run ORDER BY source_file DESC, line_no DESC) = 1
), first_rows AS (
    SELECT 0 AS run, id, struct_pack(record, source_file, record_hash, ingested_at, record_source) AS entry
    FROM stored
    UNION ALL
    SELECT * FROM counted ANTI JOIN stored USING (id) QUALIFY id IS NULL OR run = min(run) OVER (PARTITION BY id)
), states AS (
    SELECT *, IF(false, entry.record, NULL) AS replaced FROM first_rows
    UNION ALL
    SELECT
        old.run + 1,
        old.id,
        IF(new.entry.record_hash != old.entry.record_hash, new.entry, old.entry),
        IF(new.entry.record_hash != old.entry.record_hash, old.entry.record, NULL)
    FROM states AS old LEFT JOIN counted AS new ON new.id = old.id AND new.run = old.run + 1
    WHERE old.run < (SELECT count(*) FROM runs)
)
SELECT *, run = (SELECT count(*) FROM runs) AS is_final FROM states

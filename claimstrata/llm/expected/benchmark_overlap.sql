-- Every run of document words is looked up among the windows of its length.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, 0 AS copy, text FROM documents
    UNION ALL
    SELECT true, item_id, row_number() OVER (), text FROM benchmark
), words AS (
    SELECT is_item, id, copy, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, copy, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), runs AS (
    SELECT is_item, id, total, place, list(word) OVER (
        PARTITION BY is_item, id, copy ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND place <= greatest(total - 9, 1)
), beginnings AS (
    SELECT id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size FROM runs WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(windows.run))) AS place
    FROM beginnings JOIN windows ON beginnings.run[1:size] = windows.run
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (id) WHERE NOT is_item

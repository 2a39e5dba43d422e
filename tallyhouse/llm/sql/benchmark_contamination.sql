WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), item_windows AS (
    SELECT id::VARCHAR AS item_id, ahead AS passage
    FROM onward
    WHERE is_item AND len(ahead) = least(n_words, 13)
), doc_windows AS (
    SELECT id, place, ahead[:size] AS passage
    FROM onward JOIN (SELECT DISTINCT len(passage) AS size FROM item_windows) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(passage))) AS place
    FROM doc_windows JOIN item_windows USING (passage)
), found AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item

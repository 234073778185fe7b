WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, length,
           unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ')
                   FOR i IN range(1, len(words) - length + 2)]) AS passage
    FROM texts, lengths WHERE NOT is_item OR length = least(len(words), 10)
), hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item_id,
           unnest(range(document.start, document.start + document.length)) AS place
    FROM passages document JOIN passages item USING (passage)
    WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item

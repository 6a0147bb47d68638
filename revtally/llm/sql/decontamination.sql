-- A word is hit if it lies in 13 consecutive words of a benchmark item, or in all of a shorter one.
WITH texts AS (
    SELECT source, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS source, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE source = 'item' AND len(words) > 0
),
words AS (
    SELECT source, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT source, id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY source, id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS passage
    FROM words JOIN sizes ON source = 'document' OR size = least(n_words, 13)
    QUALIFY place + size - 1 <= n_words
),
hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
        unnest(range(found.place, found.place + found.size)) AS place
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE found.source = 'document' AND item.source = 'item'
)
SELECT id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE source = 'document'
GROUP BY id

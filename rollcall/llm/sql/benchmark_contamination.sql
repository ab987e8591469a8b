WITH texts AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
sized AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT item_id, unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
),
passages AS (
    SELECT
        doc_id,
        size,
        unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM sized) ON size <= len(words)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS position FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit_words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL

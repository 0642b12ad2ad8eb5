WITH split AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item_id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
item_windows AS (
    SELECT
        item_id,
        least(len(words), 10) AS size,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - size + 2)) AS place,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM (
        SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size
        FROM split
        WHERE NOT is_item
    )
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT covered) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS covered
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item

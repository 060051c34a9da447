WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
),
passages AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE item_id IS NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL

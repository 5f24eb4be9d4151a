-- uses: document_words
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS length, words
    FROM (SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark)
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, length,
           unnest([array_to_string(words[i + 1 : i + length], ' ') FOR i IN range(len(words) - length + 1)]) AS phrase
    FROM items
), places AS (
    SELECT doc_id, unnest(range(len(words) - length + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + length], ' ') FOR i IN range(len(words) - length + 1)]) AS phrase
    FROM document_words, (SELECT DISTINCT length FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM places JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

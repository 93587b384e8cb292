WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[skip + 1 : skip + width], ' ') FOR skip IN range(len(words) - width + 1)])
        AS passage
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[skip + 1 : skip + width], ' ') FOR skip IN range(len(words) - width + 1)]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(words)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word_no
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words

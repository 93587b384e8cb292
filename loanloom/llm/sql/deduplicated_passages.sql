WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS word_no, unnest(words) AS word,
        unnest([array_to_string(words[skip + 1 : skip + 20], ' ') FOR skip IN range(len(words) - 19)]) AS passage
    FROM docs
), repeats AS (
    SELECT doc_id, word_no, word,
        passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, word_no) > 1 AS opens_repeat
    FROM places
), marked AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 19 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

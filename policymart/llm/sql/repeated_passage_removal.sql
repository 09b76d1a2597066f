WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
        unnest(list_transform(
            range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' '))) AS passage
    FROM worded
), judged AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS opens_repeat
    FROM placed
), marked AS (
    SELECT doc_id, place, word,
        bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

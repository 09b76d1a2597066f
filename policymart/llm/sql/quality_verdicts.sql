WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines,
        list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place, unnest(list_transform(
        range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM worded
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless_words
    FROM worded LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 10 * n_words
        AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND 100 * n_letterless_words <= 30 * n_words
        AND 100 * n_dup_lines <= 70 * n_lines AS kept
FROM measured

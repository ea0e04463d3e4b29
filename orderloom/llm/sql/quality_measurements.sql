-- The base measurements of each document, and whether it fails the base rules.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), tokens AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS passage
    FROM tokens
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place + 8 <= n_words
), repeats AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS place FROM repeats)
    GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(covered.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (row_no)

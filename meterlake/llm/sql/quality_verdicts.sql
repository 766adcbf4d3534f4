-- The counts behind each document's verdict, and whether they alone reject it.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_no, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM words
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM (
        SELECT * FROM windows WHERE third IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1
    )
),
measured AS (
    SELECT *, coalesce(covered, 0) AS n_repeat_words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
    LEFT JOIN (SELECT row_no, count(DISTINCT place) AS covered FROM repeated GROUP BY row_no)
        USING (row_no)
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured

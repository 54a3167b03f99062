-- The counts behind the quality rules, and the verdict of the two base rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT row_no, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT row_no, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM texts)
), triples AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples
    WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no
), sizes AS (
    SELECT row_no, count(*) AS n_words, sum(length(word))::BIGINT AS word_chars
    FROM words GROUP BY row_no
), lines AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row_no
), counts AS (
    SELECT doc_id,
           coalesce(n_words, 0) AS n_words,
           coalesce(word_chars, 0) AS word_chars,
           length(text) - length(translate(text, '#*$%&|<>', '')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts
    LEFT JOIN sizes USING (row_no)
    LEFT JOIN lines USING (row_no)
    LEFT JOIN covered USING (row_no)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts

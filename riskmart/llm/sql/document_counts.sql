-- What the quality rules count in each document, and whether it fails a base rule.
WITH
    split AS (
        SELECT
            doc_id,
            coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents
    ),
    repeated AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM split)
        QUALIFY count(*) OVER (PARTITION BY doc_id, words[start : start + 2]) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated)
        GROUP BY doc_id
    )
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)

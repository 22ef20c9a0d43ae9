-- Documents linked by a Jaccard similarity of 0.9 over three-word shingles, comparing all pairs.
WITH RECURSIVE
    split AS (
        SELECT
            doc_id,
            regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 2], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM split)
        WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id AS src, other.doc_id AS dst
        FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY src, dst, one.size, other.size
        HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS target FROM documents
        UNION
        SELECT doc_id, dst FROM reached JOIN links ON target = src
    )
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id

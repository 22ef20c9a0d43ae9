-- Each client's ten most used description prefixes.
SELECT
    client_id,
    CAST(row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, phrase) AS INTEGER)
        AS phrase_rank,
    phrase,
    count(*) AS uses,
    count(*) OVER (PARTITION BY client_id) AS distinct_phrases
FROM (SELECT client_id, description[1:50] AS phrase FROM ({facts}) WHERE description IS NOT NULL)
GROUP BY client_id, phrase
QUALIFY phrase_rank <= 10

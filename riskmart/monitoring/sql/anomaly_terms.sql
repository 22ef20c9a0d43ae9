-- The words of anomalous facts with their lift.
WITH
    rated AS ({rated_facts}),
    uses AS (
        SELECT DISTINCT
            transaction_id,
            anomalous,
            unnest(regexp_extract_all(lower(nfc_normalize(description)), '\pL{3,}')) AS term
        FROM rated
    )
SELECT
    term,
    count(*) FILTER (anomalous) AS anomalous_facts,
    count(*) AS all_facts,
    anomalous_facts / all_facts / (SELECT count(*) FILTER (anomalous) / count(*) FROM rated) AS lift
FROM uses
GROUP BY term
HAVING anomalous_facts > 0

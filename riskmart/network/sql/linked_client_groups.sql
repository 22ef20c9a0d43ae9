-- Each client with the smallest client that a chain of links leads to.
WITH RECURSIVE
    pairs AS (SELECT DISTINCT payer, payee FROM ({transfers})),
    links(near, far) AS (FROM pairs UNION SELECT payee, payer FROM pairs),
    reached(client_id, origin) AS (
        SELECT client_id, client_id FROM bank_clients
        UNION
        SELECT far, origin FROM reached JOIN links ON near = client_id WHERE origin < far
    ),
    flagged AS (SELECT DISTINCT client_id, anomalous FROM ({rated_facts}) WHERE anomalous)
SELECT
    client_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(anomalous) OVER (PARTITION BY group_id) AS flagged_in_group
FROM (SELECT client_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN flagged USING (client_id)

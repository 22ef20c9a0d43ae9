-- Circles read off the full reachability relation.
WITH RECURSIVE
    flows AS (SELECT payer, payee, sum(amount) AS paid FROM ({transfers}) GROUP BY ALL),
    reach(payer, payee) AS (
        SELECT payer, payee FROM flows
        UNION
        SELECT reach.payer, flows.payee FROM reach JOIN flows ON flows.payer = reach.payee
    ),
    mutual AS (FROM reach INTERSECT SELECT payee, payer FROM reach)
SELECT
    payer AS client_id,
    min(payee) AS circle_id,
    count(*) AS circle_size,
    sum(paid) AS paid_inside
FROM mutual LEFT JOIN flows USING (payer, payee)
GROUP BY payer

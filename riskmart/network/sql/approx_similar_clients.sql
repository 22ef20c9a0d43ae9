-- The Jaccard similarity of every pair of clients that share a counterparty.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY client_id) AS size
    FROM (SELECT DISTINCT client_id, counterparty_inn FROM ({facts}))
    WHERE counterparty_inn IS NOT NULL
    QUALIFY size >= 5
)
SELECT
    a.client_id AS client_a,
    b.client_id AS client_b,
    count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM members AS a JOIN members AS b USING (counterparty_inn)
WHERE a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.size, b.size
HAVING 5 * shared >= 2 * (a.size + b.size - shared)

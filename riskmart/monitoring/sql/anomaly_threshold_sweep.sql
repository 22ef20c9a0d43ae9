-- The anomaly rule at six factors, per industry.
SELECT
    client.industry,
    factor,
    count(DISTINCT client.client_id) AS client_count,
    count(DISTINCT fact.client_id) AS flagged_clients,
    count(amount) AS flagged_payments,
    coalesce(sum(amount), 0) AS flagged_amount
FROM (SELECT *, unnest([3, 5, 10, 20, 50, 100]) AS factor FROM bank_clients) AS client
LEFT JOIN ({rated_facts}) AS fact ON fact.client_id = client.client_id AND scaled > factor * kopecks
GROUP BY ALL

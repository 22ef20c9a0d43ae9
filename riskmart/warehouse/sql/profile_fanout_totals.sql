-- True lifetime totals, and the totals that result from counting each month once per fact.
WITH
    facts AS ({facts}),
    months AS (
        SELECT client_id, sum(income) AS received, count(*) AS payments
        FROM facts
        GROUP BY client_id, month_start
    ),
    once AS (
        SELECT client_id, sum(received) AS received, sum(payments) AS payments
        FROM months
        GROUP BY ALL
    ),
    per_fact AS (
        SELECT client_id, sum(received) AS received, sum(payments) AS payments
        FROM months JOIN facts USING (client_id)
        GROUP BY ALL
    )
SELECT
    client_id AS client_id_nk,
    CAST(coalesce(once.payments, 0) AS BIGINT) AS total_transactions,
    coalesce(once.received, 0) AS total_income_all_time,
    CAST(coalesce(per_fact.payments, 0) AS DECIMAL(38, 0)) AS fanout_transactions,
    coalesce(per_fact.received, 0) AS fanout_income
FROM bank_clients
LEFT JOIN once USING (client_id)
LEFT JOIN per_fact USING (client_id)

-- Message statuses per hour of receipt.
SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (status = 'MALFORMED') AS malformed,
    count(*) FILTER (status = 'INVALID') AS invalid,
    count(*) FILTER (status = 'ACCEPTED') AS accepted,
    count(*) FILTER (received_at > transaction_date + INTERVAL 24 HOUR) AS late,
    coalesce(sum(amount), 0) AS accepted_amount
FROM ({ingest_payment_messages})
JOIN (SELECT DISTINCT message_id, received_at FROM payment_messages) USING (message_id)
GROUP BY ALL

-- The payments that the warehouse loads, with their owner, month and amount by direction.
SELECT
    payment.*,
    client_id,
    industry,
    CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
    IF(transaction_type = 'INCOME', amount, 0) AS income,
    IF(transaction_type = 'OUTCOME', amount, 0) AS outcome
FROM ({payments}) AS payment
JOIN bank_accounts USING (account_id)
JOIN bank_clients USING (client_id)
WHERE year(transaction_date) BETWEEN 2020 AND 2030 AND transaction_type IN ('INCOME', 'OUTCOME')

-- Payments at most five minutes after the twin before them.
SELECT
    transaction_id,
    account_id,
    transaction_date,
    amount,
    lag(transaction_id) OVER twins AS previous_id,
    lag(transaction_date) OVER twins AS previous_date
FROM ({payments})
WHERE account_id IS NOT NULL
WINDOW twins AS (
    PARTITION BY account_id, amount, currency, transaction_type, description, counterparty_inn
    ORDER BY transaction_date, transaction_id
)
QUALIFY transaction_date <= previous_date + INTERVAL 300 SECOND

-- Each debit between clients with the first of its credits.
SELECT
    debit.transaction_id AS debit_id,
    payer AS payer_id,
    payee AS payee_id,
    debit.transaction_date AS debit_at,
    debit.amount,
    credit.transaction_id AS credit_id,
    credit.transaction_date AS credit_at
FROM ({transfers}) AS debit
JOIN bank_clients AS sender ON sender.client_id = payer
LEFT JOIN (FROM ({facts}) WHERE transaction_type = 'INCOME') AS credit
    ON credit.client_id = payee
    AND credit.counterparty_inn = sender.inn
    AND credit.amount = debit.amount
    AND credit.transaction_date >= debit.transaction_date
    AND credit.transaction_date <= debit.transaction_date + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY debit_id, payee ORDER BY credit_at, credit_id) = 1

-- Each payment with the dimension lookups that it misses.
SELECT
    payment.*,
    account.account_id IS NULL AS no_account,
    account.account_id IS NOT NULL AND client.client_id IS NULL AS no_client,
    coalesce(transaction_type, '') NOT IN ('INCOME', 'OUTCOME') AS no_type,
    year(transaction_date) NOT BETWEEN 2020 AND 2030 AS no_date,
    no_account OR no_client OR no_type OR no_date AS rejected
FROM ({payments}) AS payment
LEFT JOIN bank_accounts AS account ON account.account_id = payment.account_id
LEFT JOIN bank_clients AS client ON client.client_id = account.client_id

-- The payments that account-level monitors watch.
FROM ({payments}) WHERE account_id IS NOT NULL AND year(transaction_date) BETWEEN 2020 AND 2030

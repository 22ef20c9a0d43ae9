-- The payments that miss any lookup.
SELECT transaction_id, account_id, transaction_date, amount, no_account, no_client, no_type, no_date
FROM ({missed_lookups})
WHERE rejected

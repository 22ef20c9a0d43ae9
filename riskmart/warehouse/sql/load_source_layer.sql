-- Control totals of the four loaded source tables and the four still empty star tables.
SELECT
    'oltp' AS layer,
    'clients' AS table_name,
    count(*) AS row_count,
    max(client_id) AS max_id,
    CAST(NULL AS DECIMAL(38, 2)) AS amount_total
FROM bank_clients
UNION ALL
SELECT 'oltp', 'accounts', count(*), max(account_id), sum(current_balance) FROM bank_accounts
UNION ALL
SELECT 'oltp', 'transactions', count(*), max(transaction_id), sum(amount) FROM ({payments})
UNION ALL
SELECT 'oltp', 'credit_applications', count(*), max(application_id), sum(requested_amount)
FROM credit_applications
UNION ALL
SELECT
    'dwh',
    unnest(['dim_date', 'dim_client', 'dim_transaction_type', 'fact_transactions']),
    0,
    NULL,
    NULL

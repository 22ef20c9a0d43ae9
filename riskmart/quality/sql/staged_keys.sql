-- Each non-null staged value of a unique column, and whether the exported table holds it too.
SELECT * FROM (
    SELECT
        'staged_clients' AS table_name,
        'client_id' AS column_name,
        CAST(client_id AS VARCHAR) AS key_value,
        row_id,
        client_id IN (SELECT client_id FROM bank_clients) AS already_stored
    FROM staged_clients
    UNION ALL
    SELECT 'staged_clients', 'inn', inn, row_id, inn IN (SELECT inn FROM bank_clients)
    FROM staged_clients
    UNION ALL
    SELECT
        'staged_accounts', 'account_id', CAST(account_id AS VARCHAR), row_id,
        account_id IN (SELECT account_id FROM bank_accounts)
    FROM staged_accounts
    UNION ALL
    SELECT
        'staged_accounts', 'account_number', account_number, row_id,
        account_number IN (SELECT account_number FROM bank_accounts)
    FROM staged_accounts
    UNION ALL
    SELECT
        'staged_transactions', 'transaction_id', CAST(transaction_id AS VARCHAR), row_id,
        transaction_id IN (SELECT transaction_id FROM bank_transactions)
    FROM staged_transactions
    UNION ALL
    SELECT
        'staged_applications', 'application_id', CAST(application_id AS VARCHAR), row_id,
        application_id IN (SELECT application_id FROM credit_applications)
    FROM staged_applications
)
WHERE key_value IS NOT NULL

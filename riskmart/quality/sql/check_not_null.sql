-- Each null in a required column of a staged table.
WITH cells AS (
    SELECT
        'staged_clients' AS table_name,
        row_id,
        unnest(['client_id', 'inn', 'company_name', 'registration_date']) AS column_name,
        unnest([client_id IS NULL, inn IS NULL, company_name IS NULL, registration_date IS NULL])
            AS gap
    FROM staged_clients
    UNION ALL
    SELECT
        'staged_accounts',
        row_id,
        unnest(['account_id', 'account_number', 'open_date']),
        unnest([account_id IS NULL, account_number IS NULL, open_date IS NULL])
    FROM staged_accounts
    UNION ALL
    SELECT
        'staged_transactions',
        row_id,
        unnest(['transaction_id', 'transaction_date', 'amount']),
        unnest([transaction_id IS NULL, transaction_date IS NULL, amount IS NULL])
    FROM staged_transactions
    UNION ALL
    SELECT
        'staged_applications',
        row_id,
        unnest(['application_id', 'request_date']),
        unnest([application_id IS NULL, request_date IS NULL])
    FROM staged_applications
)
SELECT table_name, row_id, column_name FROM cells WHERE gap

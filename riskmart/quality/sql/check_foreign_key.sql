-- Each distinct row whose reference leads nowhere.
WITH
    any_client AS (SELECT client_id FROM bank_clients UNION SELECT client_id FROM staged_clients),
    any_account AS (
        SELECT account_id FROM bank_accounts UNION SELECT account_id FROM staged_accounts
    )
SELECT * FROM (
    SELECT
        'bank_accounts' AS table_name,
        account_id AS row_key,
        'client_id' AS column_name,
        client_id AS missing_id
    FROM bank_accounts ANTI JOIN bank_clients USING (client_id)
    UNION
    SELECT 'credit_applications', application_id, 'client_id', client_id
    FROM credit_applications ANTI JOIN bank_clients USING (client_id)
    UNION
    SELECT 'bank_transactions', transaction_id, 'account_id', account_id
    FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
    UNION
    SELECT 'staged_accounts', row_id, 'client_id', client_id
    FROM staged_accounts ANTI JOIN any_client USING (client_id)
    UNION
    SELECT 'staged_applications', row_id, 'client_id', client_id
    FROM staged_applications ANTI JOIN any_client USING (client_id)
    UNION
    SELECT 'staged_transactions', row_id, 'account_id', account_id
    FROM staged_transactions ANTI JOIN any_account USING (account_id)
)
WHERE missing_id IS NOT NULL

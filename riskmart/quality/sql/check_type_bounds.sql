-- Each staged text that is too long and each amount that is no money. Amounts have no length limit.
WITH cells AS (
    SELECT
        'staged_clients' AS table_name,
        row_id,
        unnest(['inn', 'company_name', 'industry', 'region']) AS column_name,
        unnest([inn, company_name, industry, region]) AS cell,
        unnest([12, 255, 100, 100]) AS max_length
    FROM staged_clients
    UNION ALL
    SELECT
        'staged_accounts',
        row_id,
        unnest(['account_number', 'currency', 'current_balance']),
        unnest([account_number, currency, current_balance]),
        unnest([20, 3, NULL])
    FROM staged_accounts
    UNION ALL
    SELECT
        'staged_transactions',
        row_id,
        unnest(['currency', 'transaction_type', 'counterparty_inn', 'amount']),
        unnest([currency, transaction_type, counterparty_inn, amount]),
        unnest([3, 20, 12, NULL])
    FROM staged_transactions
    UNION ALL
    SELECT
        'staged_applications',
        row_id,
        unnest(['status', 'requested_amount']),
        unnest([status, requested_amount]),
        unnest([20, NULL])
    FROM staged_applications
)
SELECT
    table_name,
    row_id,
    column_name,
    CASE
        WHEN max_length IS NOT NULL THEN IF(length(cell) > max_length, 'TOO_LONG', NULL)
        WHEN NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN 'NOT_A_NUMBER'
        WHEN regexp_matches(cell, '^-?0*([1-9][0-9]{16}|9{16}\.99[5-9])') THEN 'OVERFLOW'
    END AS problem
FROM cells
WHERE problem IS NOT NULL

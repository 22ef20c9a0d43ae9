-- The verdict on each staged row. Parents are checked before their children.
WITH faults AS (
    SELECT table_name, row_id, arg_min(fault, precedence) AS fault
    FROM (
        SELECT table_name, row_id, 'NOT_NULL' AS fault, 1 AS precedence FROM ({check_not_null})
        UNION ALL
        SELECT table_name, row_id, 'BOUNDS', 2 FROM ({check_type_bounds})
        UNION ALL
        SELECT table_name, row_id, 'DOMAIN', 3 FROM ({check_domain})
        UNION ALL
        SELECT table_name, row_id, 'DUPLICATE', 4 FROM ({staged_keys})
        QUALIFY already_stored
            OR row_id > min(row_id) OVER (PARTITION BY table_name, column_name, key_value)
    )
    GROUP BY ALL
),
clients AS (
    SELECT table_name, row_id, client_id, coalesce(fault, 'ACCEPTED') AS verdict
    FROM (SELECT 'staged_clients' AS table_name, * FROM staged_clients)
    LEFT JOIN faults USING (table_name, row_id)
),
owners AS (
    SELECT client_id FROM bank_clients
    UNION
    SELECT client_id FROM clients WHERE verdict = 'ACCEPTED'
),
accounts AS (
    SELECT
        table_name,
        row_id,
        account_id,
        coalesce(fault, IF(client_id IS NULL OR client_id IN (FROM owners), 'ACCEPTED', 'ORPHAN'))
            AS verdict
    FROM (SELECT 'staged_accounts' AS table_name, * FROM staged_accounts)
    LEFT JOIN faults USING (table_name, row_id)
),
opened AS (
    SELECT account_id FROM bank_accounts
    UNION
    SELECT account_id FROM accounts WHERE verdict = 'ACCEPTED'
)
SELECT table_name, row_id, verdict FROM clients
UNION ALL
SELECT table_name, row_id, verdict FROM accounts
UNION ALL
SELECT
    table_name,
    row_id,
    coalesce(fault, IF(account_id IS NULL OR account_id IN (FROM opened), 'ACCEPTED', 'ORPHAN'))
FROM (SELECT 'staged_transactions' AS table_name, * FROM staged_transactions)
LEFT JOIN faults USING (table_name, row_id)
UNION ALL
SELECT
    table_name,
    row_id,
    coalesce(fault, IF(client_id IS NULL OR client_id IN (FROM owners), 'ACCEPTED', 'ORPHAN'))
FROM (SELECT 'staged_applications' AS table_name, * FROM staged_applications)
LEFT JOIN faults USING (table_name, row_id)

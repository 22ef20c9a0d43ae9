-- Each staged value outside its column's list.
SELECT
    'staged_transactions' AS table_name,
    row_id,
    'transaction_type' AS column_name,
    transaction_type AS bad_value
FROM staged_transactions
WHERE transaction_type NOT IN ('INCOME', 'OUTCOME')
UNION ALL
SELECT 'staged_applications', row_id, 'status', status
FROM staged_applications
WHERE status NOT IN ('APPROVED', 'REJECTED', 'IN_REVIEW')

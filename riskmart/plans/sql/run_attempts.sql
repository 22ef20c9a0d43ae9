-- For every run, each payment's latest version by then and whether that version can be loaded.
WITH
    versions AS (
        SELECT *, TIMESTAMP '-infinity' AS extracted_at FROM bank_transactions
        UNION
        FROM transaction_extracts
    ),
    sightings AS (
        SELECT client_id, TIMESTAMP '-infinity' AS extracted_at FROM bank_clients
        UNION
        SELECT client_id, extracted_at FROM client_extracts
    ),
    runs AS (
        SELECT run_at, CAST(row_number() OVER (ORDER BY run_at) - 1 AS INTEGER) AS run_no
        FROM (
            SELECT TIMESTAMP '-infinity' AS run_at
            UNION SELECT extracted_at FROM versions
            UNION SELECT extracted_at FROM sightings
        )
    ),
    seen AS (
        FROM runs JOIN versions ON extracted_at <= run_at
        QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_no, transaction_id)
    )
SELECT
    seen.*,
    client_id,
    account_number IS NOT NULL AS has_account,
    coalesce(known_since <= run_at, false) AS has_client,
    coalesce(transaction_type IN ('INCOME', 'OUTCOME'), false) AS has_type,
    year(transaction_date) BETWEEN 2020 AND 2030 AS has_date,
    has_client AND has_type AND has_date AS loadable
FROM seen
LEFT JOIN bank_accounts USING (account_id)
LEFT JOIN (SELECT client_id, min(extracted_at) AS known_since FROM sightings GROUP BY ALL)
    USING (client_id)

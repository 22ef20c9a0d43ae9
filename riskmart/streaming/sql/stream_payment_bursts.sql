-- Runs of payments without a gap of more than 30 minutes.
WITH
    gaps AS (
        SELECT
            *,
            transaction_date - INTERVAL 30 MINUTE
                > lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date)
                AS opens
        FROM ({account_payments})
    ),
    runs AS (
        SELECT
            *,
            count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY transaction_date) AS run
        FROM gaps
    )
SELECT
    account_id,
    min(transaction_date) AS first_at,
    max(transaction_date) AS last_at,
    count(*) AS tx_count,
    sum(abs(amount)) AS turnover
FROM runs
GROUP BY account_id, run
HAVING count(*) >= 5

-- Payments above ten times the mean of their account's previous 30 days.
SELECT
    transaction_id,
    account_id,
    transaction_date,
    amount,
    count(*) OVER history AS history_count,
    sum(amount) OVER history AS history_amount
FROM ({account_payments})
WINDOW history AS (
    PARTITION BY account_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 3 AND CAST(amount AS DECIMAL(38, 2)) * history_count > 10 * history_amount

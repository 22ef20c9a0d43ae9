-- Each payment in the version of the first run that can load it.
SELECT
    *,
    CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
    IF(transaction_type = 'INCOME', amount, 0) AS income,
    IF(transaction_type = 'OUTCOME', amount, 0) AS outcome
FROM ({run_attempts})
WHERE loadable
QUALIFY run_no = min(run_no) OVER (PARTITION BY transaction_id)

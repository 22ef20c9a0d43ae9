-- The facts that the run of an extract adds to months before that extract's own.
SELECT
    run_at AS extracted_at,
    month_start,
    count(*) AS payments,
    count(DISTINCT client_id) AS clients,
    sum(income) AS added_income,
    sum(outcome) AS added_outcome,
    CAST(run_at::DATE - min(transaction_date)::DATE AS INTEGER) AS max_delay_days
FROM ({incremental_facts})
WHERE run_no > 0 AND month_start < date_trunc('month', run_at)
GROUP BY run_at, month_start

-- Monthly totals rebuilt in full from the facts of all runs.
SELECT
    client_id AS client_id_nk,
    CAST(year(month_start) AS INTEGER) AS year_num,
    CAST(month(month_start) AS INTEGER) AS month_num,
    sum(income) AS total_income,
    sum(outcome) AS total_outcome,
    sum(income) - sum(outcome) AS net_cashflow,
    count(*) AS tx_count,
    max(run_no) AS last_run_no
FROM ({incremental_facts})
GROUP BY client_id, month_start

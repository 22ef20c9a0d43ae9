-- The fact table after the last run, without fact_id.
SELECT
    transaction_id AS transaction_id_nk,
    client_id AS client_id_nk,
    CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id,
    transaction_type AS type_name,
    amount AS amount_rub,
    description,
    run_no
FROM ({incremental_facts})

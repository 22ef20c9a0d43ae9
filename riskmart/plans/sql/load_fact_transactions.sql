-- The facts of the export with their dimension keys. Any unique fact_id will do, so it is left out.
SELECT
    transaction_id AS transaction_id_nk,
    client_sk,
    client_id AS client_id_nk,
    CAST(strftime(transaction_date, '%Y%m%d') AS INTEGER) AS date_id,
    CAST(IF(transaction_type = 'INCOME', 1, 2) AS BIGINT) AS type_id,
    amount AS amount_rub,
    description,
    TIMESTAMP '2025-01-01' AS etl_processed_dt
FROM ({facts})
JOIN (SELECT client_id, row_number() OVER (ORDER BY client_id) AS client_sk FROM bank_clients)
    USING (client_id)

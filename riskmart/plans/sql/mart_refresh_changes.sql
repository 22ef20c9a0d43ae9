-- The clients whose profile after all runs is new or differs from that after the export.
WITH facts AS ({incremental_facts})
SELECT
    client_id AS client_id_nk,
    IF(earlier.client_id_nk IS NULL, 'ADDED', 'CHANGED') AS change_kind,
    earlier.income_trend_label AS old_label,
    trend AS new_label,
    earlier.has_anomaly_tx AS old_flag,
    coalesce(flag, 0) AS new_flag,
    earlier.total_transactions AS old_transactions,
    coalesce(payments, 0) AS new_transactions
FROM (SELECT client_id FROM bank_clients UNION SELECT client_id FROM client_extracts)
LEFT JOIN ({client_standing}) USING (client_id)
LEFT JOIN ({client_financial_profile}) AS earlier ON earlier.client_id_nk = client_id
WHERE old_label IS DISTINCT FROM new_label OR old_flag IS DISTINCT FROM new_flag

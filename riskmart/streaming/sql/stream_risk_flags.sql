-- The flags of every client with facts.
WITH facts AS ({facts})
SELECT
    client_id,
    payments AS total_transactions,
    largest AS max_single_tx,
    flag AS has_anomaly_tx,
    trend AS income_trend_label,
    risky AS is_risky_client
FROM ({client_standing})

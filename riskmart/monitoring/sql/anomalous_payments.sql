-- The facts above ten times their client's mean.
SELECT
    transaction_id,
    client_id,
    transaction_date,
    transaction_type,
    amount,
    description,
    counterparty_inn,
    CAST(
        sign(scaled) * sign(kopecks)
        * ((20 * abs(scaled) + abs(kopecks)) // nullif(2 * abs(kopecks), 0))
        AS DECIMAL(36, 0)
    ) * 0.1 AS anomaly_ratio
FROM ({rated_facts})
WHERE anomalous

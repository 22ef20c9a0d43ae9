-- Each loan request joined to all earlier facts of its client.
WITH history AS (
    SELECT
        request.*,
        fact.* EXCLUDE (client_id),
        transaction_date >= request_date - INTERVAL 90 DAY AS recent
    FROM credit_applications AS request
    LEFT JOIN ({facts}) AS fact
        ON fact.client_id = request.client_id AND transaction_date < request_date
)
SELECT
    application_id,
    client_id,
    count(*) FILTER (recent) AS tx_count_90d,
    coalesce(sum(income) FILTER (recent), 0) AS income_90d,
    coalesce(sum(outcome) FILTER (recent), 0) AS outcome_90d,
    max(transaction_date) AS last_payment_at,
    coalesce(max(amount)::DECIMAL(38, 2) * count(*) > 10 * sum(amount), false) AS had_anomaly,
    IF(income_90d > 0, requested_amount::DOUBLE / income_90d::DOUBLE, NULL) AS amount_to_income
FROM history
GROUP BY application_id, client_id, requested_amount

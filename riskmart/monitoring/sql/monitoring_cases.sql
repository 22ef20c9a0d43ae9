-- Each client's alerted payments, split where 30 days pass, with the first clear review after them.
WITH
    alerts AS (
        SELECT transaction_id, 'anomaly' AS rule FROM ({anomalous_payments})
        UNION ALL
        SELECT outcome_id, 'pass' FROM ({pass_through_payments})
        UNION ALL
        SELECT transaction_id, 'split' FROM ({split_payment_alerts})
    ),
    alerted AS (
        SELECT client_id, transaction_id, transaction_date, amount, list(rule) AS rules
        FROM alerts JOIN ({facts}) USING (transaction_id)
        GROUP BY ALL
    ),
    openings AS (
        SELECT DISTINCT client_id, transaction_date AS opened_at
        FROM alerted AS this
        ANTI JOIN alerted AS before
            ON this.client_id = before.client_id
            AND this.transaction_date > before.transaction_date
            AND this.transaction_date <= before.transaction_date + INTERVAL 720 HOUR
    ),
    cases AS (
        SELECT
            alerted.client_id,
            opened_at,
            max(transaction_date) AS last_alert_at,
            count(*) AS payments,
            sum(amount) AS alerted_amount,
            count(*) FILTER (list_contains(rules, 'anomaly')) AS anomaly_alerts,
            count(*) FILTER (list_contains(rules, 'pass')) AS pass_through_alerts,
            count(*) FILTER (list_contains(rules, 'split')) AS split_alerts
        FROM alerted
        ASOF JOIN openings
            ON alerted.client_id = openings.client_id AND transaction_date >= opened_at
        GROUP BY ALL
    ),
    answers AS (
        SELECT *, regexp_extract(lower(reply), '(?:^|\PL)(да|нет)(?:\PL|$)', 1) AS answer
        FROM past_reviews
        WHERE answer != ''
    )
SELECT cases.*, review_id, CASE answer WHEN 'да' THEN 'YES' WHEN 'нет' THEN 'NO' END AS verdict
FROM cases LEFT JOIN answers ON cases.client_id = answers.client_id AND reviewed_at >= last_alert_at
QUALIFY 1
    = row_number() OVER (PARTITION BY cases.client_id, opened_at ORDER BY reviewed_at, review_id)

-- One profile per client, idle ones included.
WITH
    facts AS ({facts}),
    keywords AS (
        SELECT
            client_id,
            array_to_string(list_sort(list(DISTINCT description[1:50])), ' | ') AS joined
        FROM facts
        WHERE description IS NOT NULL
        GROUP BY client_id
    )
SELECT
    row_number() OVER (ORDER BY client_id) AS client_sk,
    client_id AS client_id_nk,
    company_name,
    industry,
    region,
    is_active,
    coalesce(received, 0) AS last_month_income,
    coalesce(recent_mean, 0) AS avg_income_3m,
    trend AS income_trend_label,
    coalesce(lifetime_income, 0) AS total_income_all_time,
    coalesce(payments, 0) AS total_transactions,
    coalesce(flag, 0) AS has_anomaly_tx,
    joined AS transaction_keywords_sample
FROM bank_clients
LEFT JOIN ({client_standing}) USING (client_id)
LEFT JOIN keywords USING (client_id)

-- Totals, anomaly rate and trend mix per industry.
SELECT
    industry,
    count(*) AS client_count,
    sum(total_income_all_time) AS total_income,
    CAST(sum(total_transactions) AS BIGINT) AS total_tx,
    count(*) FILTER (has_anomaly_tx = 1) AS anomaly_client_count,
    CAST((2000 * anomaly_client_count + client_count) // (2 * client_count) * 0.1 AS DECIMAL(4, 1))
        AS anomaly_rate_pct,
    count(*) FILTER (income_trend_label = 'GROWTH') AS clients_growth,
    count(*) FILTER (income_trend_label = 'STABLE') AS clients_stable,
    count(*) FILTER (income_trend_label = 'DECLINE') AS clients_decline
FROM ({client_financial_profile})
GROUP BY industry

-- The flagged profiles with their largest and mean amount.
WITH facts AS ({facts})
SELECT
    client_id_nk,
    company_name,
    industry,
    region,
    last_month_income,
    avg_income_3m,
    income_trend_label,
    total_transactions,
    largest AS max_single_tx,
    CAST(mean AS DECIMAL(18, 2)) AS avg_tx_amount,
    ratio AS anomaly_ratio,
    transaction_keywords_sample
FROM ({client_financial_profile})
JOIN ({client_standing}) ON client_id = client_id_nk
WHERE flag = 1

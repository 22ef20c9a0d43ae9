-- The profiles with filled keywords, trend score and risk mark.
SELECT
    * REPLACE (
        client_id_nk AS client_sk,
        coalesce(transaction_keywords_sample, 'Нет данных') AS transaction_keywords_sample
    ),
    list_position(['NEW', 'DECLINE', 'STABLE', 'GROWTH'], income_trend_label) - 3 AS trend_score,
    coalesce(has_anomaly_tx = 1 AND trend_score < 0, false) AS is_risky_client
FROM ({client_financial_profile})

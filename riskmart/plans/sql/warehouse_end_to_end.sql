-- Row count and control total of each published relation.
SELECT 'dim_client' AS relation, count(*) AS row_count, NULL::DECIMAL(38, 2) AS control_total
FROM bank_clients
UNION ALL
SELECT 'dim_date', 4018, NULL
UNION ALL
SELECT 'dim_transaction_type', 2, NULL
UNION ALL
SELECT 'fact_transactions', count(*), coalesce(sum(amount), 0) FROM ({facts})
UNION ALL
SELECT 'client_financial_profile', count(*), coalesce(sum(last_month_income), 0)
FROM ({client_financial_profile})
UNION ALL
SELECT 'monthly_client_summary', count(*), coalesce(sum(net_cashflow), 0)
FROM ({monthly_client_summary})
UNION ALL
SELECT 'industry_risk_summary', count(*), coalesce(sum(total_income), 0)
FROM ({industry_risk_summary})
UNION ALL
SELECT 'top_anomaly_clients', count(*), coalesce(sum(max_single_tx), 0) FROM ({top_anomaly_clients})
UNION ALL
SELECT 'portfolio_by_industry', count(*), coalesce(sum(total_income_all_time), 0)
FROM ({portfolio_by_industry})

-- Cash flow per client and active month.
SELECT
    client_id AS client_id_nk,
    company_name,
    client.industry,
    region,
    CAST(year(month_start) AS INTEGER) AS year_num,
    CAST(month(month_start) AS INTEGER) AS month_num,
    sum(income) AS total_income,
    sum(outcome) AS total_outcome,
    sum(income) - sum(outcome) AS net_cashflow,
    count(*) AS tx_count
FROM ({facts})
JOIN bank_clients AS client USING (client_id)
GROUP BY ALL

-- The totals of the batch cash-flow report.
SELECT client_id_nk AS client_id, * EXCLUDE (client_id_nk, company_name, industry, region)
FROM ({monthly_client_summary})

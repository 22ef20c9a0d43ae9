-- Income, clients and risky clients per known industry.
SELECT
    industry,
    sum(total_income_all_time) AS total_income_all_time,
    count(*) AS client_count,
    count(*) FILTER (is_risky_client) AS risky_count
FROM ({risk_features})
WHERE industry IS NOT NULL
GROUP BY industry

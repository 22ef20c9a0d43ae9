-- Cash flow and distinct clients for every subset of industry, region and quarter.
SELECT
    CAST(GROUPING(industry, region, year_quarter) AS INTEGER) AS grouping_level,
    industry,
    region,
    year_quarter,
    sum(income) AS total_income,
    sum(outcome) AS total_outcome,
    count(*) AS tx_count,
    count(DISTINCT client_id) AS client_count
FROM (
    SELECT fact.*, region, year(month_start) || '-Q' || quarter(month_start) AS year_quarter
    FROM ({facts}) AS fact JOIN bank_clients USING (client_id)
)
GROUP BY CUBE (industry, region, year_quarter)
HAVING count(*) > 0

-- Source, loaded and missing payments per month and currency.
SELECT
    CAST(year(transaction_date) AS INTEGER) AS year_num,
    CAST(month(transaction_date) AS INTEGER) AS month_num,
    currency,
    count(*) AS source_count,
    sum(amount) AS source_amount,
    count(*) FILTER (NOT rejected) AS loaded_count,
    coalesce(sum(amount) FILTER (NOT rejected), 0) AS loaded_amount,
    count(*) FILTER (rejected) AS missing_count,
    coalesce(sum(amount) FILTER (rejected), 0) AS missing_amount
FROM ({missed_lookups})
GROUP BY ALL

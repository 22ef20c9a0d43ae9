-- The calendar with the number of payments on each day.
SELECT
    CAST(strftime(midnight, '%Y%m%d') AS INTEGER) AS date_id,
    CAST(midnight AS DATE) AS actual_date,
    dayname(midnight) AS day_name,
    monthname(midnight) AS month_name,
    CAST(year(midnight) AS INTEGER) AS year_num,
    CAST(quarter(midnight) AS INTEGER) AS quarter_num,
    count(transaction_id) AS payment_count
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(midnight)
LEFT JOIN ({payments}) ON CAST(transaction_date AS DATE) = CAST(midnight AS DATE)
GROUP BY midnight

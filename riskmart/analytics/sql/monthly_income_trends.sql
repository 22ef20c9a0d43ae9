-- Each client's active months with moving average, previous income and label.
WITH facts AS ({facts})
SELECT
    client_id,
    CAST(year(month_start) AS INTEGER) AS year_num,
    CAST(month(month_start) AS INTEGER) AS month_num,
    received AS income_monthly,
    recent_mean AS moving_avg_income_3m,
    received_before AS prev_month_income,
    trend AS income_trend_label,
    is_latest
FROM ({trend_months})

-- Every calendar month from a client's first one, with zeros for the silent months.
WITH
    facts AS ({facts}),
    grid AS (
        SELECT
            client_id,
            CAST(unnest(generate_series(since, newest, INTERVAL 1 MONTH)) AS DATE) AS month_start
        FROM (
            SELECT client_id, min(month_start) AS since, max(max(month_start)) OVER () AS newest
            FROM facts
            GROUP BY client_id
        )
    ),
    months AS (
        SELECT client_id, month_start, count(amount) AS tx_count, coalesce(sum(income), 0) AS income
        FROM grid LEFT JOIN facts USING (client_id, month_start)
        GROUP BY ALL
    ),
    summed AS (
        SELECT
            *,
            CAST(sum(income * 100) OVER recent AS HUGEINT) AS kopecks,
            count(*) OVER recent AS n
        FROM months
        WINDOW recent AS (PARTITION BY client_id ORDER BY month_start ROWS 2 PRECEDING)
    )
SELECT
    client_id,
    month_start,
    tx_count,
    income,
    CAST(sign(kopecks) * ((20000 * abs(kopecks) + n) // (2 * n)) AS DECIMAL(32, 0)) * 0.000001
        AS avg_income_3m,
    lag(income, 12) OVER in_order AS income_year_ago,
    CAST(
        date_diff('month', max(month_start) FILTER (tx_count > 0) OVER in_order, month_start)
        AS INTEGER
    ) AS silent_months
FROM summed
WINDOW in_order AS (PARTITION BY client_id ORDER BY month_start)

-- Totals, anomaly flag and latest trend per client. Reads the enclosing query's `facts`.
-- Rounding is done on whole kopecks: (2a + b) // 2b is a / b with halves rounded up.
SELECT
    *,
    CAST(top * payments > 10 * kopecks AS INTEGER) AS flag,
    flag = 1 AND trend IN ('NEW', 'DECLINE') AS risky,
    CAST(sign(kopecks) * ((2 * abs(kopecks) + payments) // (2 * payments)) AS DECIMAL(30, 0)) * 0.01
        AS mean,
    CAST(
        sign(top) * sign(kopecks)
        * ((20 * abs(top) * payments + abs(kopecks)) // nullif(2 * abs(kopecks), 0))
        AS DECIMAL(36, 0)
    ) * 0.1 AS ratio
FROM (
    SELECT
        client_id,
        count(*) AS payments,
        sum(income) AS lifetime_income,
        max(amount) AS largest,
        CAST(CAST(max(amount) AS DECIMAL(38, 2)) * 100 AS HUGEINT) AS top,
        CAST(sum(amount) * 100 AS HUGEINT) AS kopecks
    FROM facts
    GROUP BY client_id
)
JOIN (FROM ({trend_months}) WHERE is_latest) USING (client_id)

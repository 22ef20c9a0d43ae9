-- Each client's active months with their trend. Reads the enclosing query's `facts`.
SELECT
    client_id,
    month_start,
    received,
    CAST(round(sum(received * 100) OVER recent) AS HUGEINT) AS recent_kopecks,
    count(*) OVER recent AS recent_months,
    CAST(
        sign(recent_kopecks)
        * ((20000 * abs(recent_kopecks) + recent_months) // (2 * recent_months))
        AS DECIMAL(32, 0)
    ) * 0.000001 AS recent_mean,
    lag(received) OVER in_order AS received_before,
    IF(
        coalesce(received_before, 0) = 0,
        'NEW',
        ['DECLINE', 'STABLE', 'GROWTH'][2 + sign(received - received_before)]
    ) AS trend,
    lead(month_start) OVER in_order IS NULL AS is_latest
FROM (SELECT client_id, month_start, sum(income) AS received FROM facts GROUP BY ALL)
WINDOW
    in_order AS (PARTITION BY client_id ORDER BY month_start),
    recent AS (PARTITION BY client_id ORDER BY month_start ROWS 2 PRECEDING)

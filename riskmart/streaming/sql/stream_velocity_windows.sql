-- Each payment counted in the four sliding days that hold it.
SELECT
    account_id,
    window_start,
    count(*) AS tx_count,
    sum(abs(amount)) AS turnover,
    max(amount) AS max_amount
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, transaction_date) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM ({account_payments})
)
GROUP BY ALL
HAVING count(*) >= 10

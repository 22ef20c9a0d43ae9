-- Active days that follow 180 silent ones, joined to the facts of their first 30 days.
WITH
    facts AS (SELECT *, CAST(transaction_date AS DATE) AS active_day FROM ({facts})),
    wakeups AS (
        SELECT
            account_id,
            active_day AS wake_date,
            lag(active_day) OVER (PARTITION BY account_id ORDER BY active_day) AS previous_date
        FROM (SELECT DISTINCT account_id, active_day FROM facts)
        QUALIFY wake_date - previous_date >= 180
    )
SELECT
    account_id,
    wake_date,
    client_id,
    previous_date,
    CAST(wake_date - previous_date AS INTEGER) AS gap_days,
    count(*) AS tx_count_30d,
    sum(abs(amount)) AS turnover_30d
FROM wakeups JOIN facts USING (account_id)
WHERE active_day BETWEEN wake_date AND wake_date + 29
GROUP BY ALL

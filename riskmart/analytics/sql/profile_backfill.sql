-- The profile rules applied afresh to each client's facts up to each month-end of 2024.
WITH
    snapshots AS (
        SELECT *, row_number() OVER (ORDER BY client_id, as_of) AS snapshot_id
        FROM (
            SELECT client_id, last_day(make_date(2024, unnest(range(1, 13)), 1)) AS as_of
            FROM bank_clients
        )
    ),
    facts AS (
        SELECT snapshot_id AS client_id, month_start, income, amount
        FROM ({facts}) JOIN snapshots USING (client_id)
        WHERE month_start <= as_of
    )
SELECT
    snapshots.client_id,
    as_of,
    coalesce(payments, 0) AS total_transactions,
    coalesce(received, 0) AS last_month_income,
    trend AS income_trend_label,
    coalesce(flag, 0) AS has_anomaly_tx,
    coalesce(risky, false) AS is_risky_client
FROM snapshots
LEFT JOIN ({client_standing}) AS standing ON standing.client_id = snapshot_id

-- Runs of at least three consecutive months with the same payment, grown from their first month.
WITH RECURSIVE
    monthly AS (
        SELECT
            struct_pack(client_id, transaction_type, counterparty_inn, currency, amount) AS kind,
            month_start,
            count(*) AS payments
        FROM ({facts})
        WHERE amount > 0 AND counterparty_inn IS NOT NULL
        GROUP BY ALL
    ),
    grown AS (
        SELECT *, month_start AS first_month
        FROM monthly AS this
        ANTI JOIN monthly AS before
            ON this.kind IS NOT DISTINCT FROM before.kind
            AND this.month_start = before.month_start + INTERVAL 1 MONTH
        UNION ALL
        SELECT monthly.*, first_month
        FROM grown JOIN monthly
            ON grown.kind IS NOT DISTINCT FROM monthly.kind
            AND monthly.month_start = grown.month_start + INTERVAL 1 MONTH
    )
SELECT
    unnest(kind),
    first_month,
    max(month_start) AS last_month,
    CAST(count(*) AS INTEGER) AS months,
    CAST(sum(payments) AS BIGINT) AS payments,
    max(month_start) < DATE '2024-12-01' AS has_ended
FROM grown
GROUP BY kind, first_month
HAVING count(*) >= 3

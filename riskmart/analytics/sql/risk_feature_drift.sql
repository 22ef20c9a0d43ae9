-- The stability index of four features against January 2024, from each side's rows per bin.
WITH
    active AS (FROM ({profile_backfill}) WHERE total_transactions > 0),
    sorted AS (
        SELECT list(last_month_income ORDER BY last_month_income) AS incomes
        FROM active
        WHERE as_of = DATE '2024-01-31'
    ),
    binned AS (
        SELECT
            as_of,
            unnest(['last_month_income', 'income_trend_label', 'has_anomaly_tx', 'is_risky_client'])
                AS feature,
            unnest([
                len([
                    k FOR k IN range(1, 10)
                    IF incomes[(k * len(incomes) + 9) // 10] < last_month_income
                ])::TEXT,
                income_trend_label,
                has_anomaly_tx::TEXT,
                is_risky_client::TEXT
            ]) AS bin
        FROM active, sorted
        WHERE len(incomes) > 0
    ),
    counted AS (
        SELECT
            later.as_of,
            feature,
            count(*) FILTER (binned.as_of < later.as_of) AS old_rows,
            count(*) FILTER (binned.as_of = later.as_of) AS new_rows
        FROM (SELECT DISTINCT as_of FROM active WHERE as_of > DATE '2024-01-31') AS later
        JOIN binned ON binned.as_of IN (later.as_of, DATE '2024-01-31')
        GROUP BY later.as_of, feature, bin
    ),
    shares AS (
        SELECT
            *,
            (old_rows + 0.5) / (sum(old_rows) OVER side + count(*) OVER side / 2) AS p,
            (new_rows + 0.5) / (sum(new_rows) OVER side + count(*) OVER side / 2) AS q
        FROM counted
        WINDOW side AS (PARTITION BY as_of, feature)
    )
SELECT
    as_of,
    feature,
    CAST(sum(old_rows) AS BIGINT) AS baseline_clients,
    CAST(sum(new_rows) AS BIGINT) AS clients,
    CAST(count(*) AS INTEGER) AS bins,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY as_of, feature

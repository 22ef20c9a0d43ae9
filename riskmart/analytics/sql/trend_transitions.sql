-- Consecutive trend labels of a client, counted per industry.
WITH
    facts AS ({facts}),
    steps AS (
        SELECT
            client_id,
            trend AS from_label,
            lead(trend) OVER (PARTITION BY client_id ORDER BY month_start) AS to_label
        FROM ({trend_months})
    )
SELECT
    industry,
    from_label,
    to_label,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY industry, from_label) AS share
FROM steps JOIN bank_clients USING (client_id)
WHERE to_label IS NOT NULL
GROUP BY industry, from_label, to_label

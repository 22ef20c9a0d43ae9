-- The first three risky clients of each industry by anomaly ratio.
WITH facts AS ({facts})
SELECT
    industry,
    CAST(
        row_number() OVER (PARTITION BY industry ORDER BY ratio DESC NULLS FIRST, client_id)
        AS INTEGER
    ) AS queue_rank,
    client_id,
    largest AS max_single_tx,
    ratio AS anomaly_ratio,
    count(*) OVER (PARTITION BY industry) AS risky_in_industry
FROM ({client_standing})
JOIN bank_clients USING (client_id)
WHERE risky
QUALIFY queue_rank <= 3

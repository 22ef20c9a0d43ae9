-- The facts more than ten median deviations above their client's median.
WITH
    facts AS (SELECT transaction_id, client_id, amount::DECIMAL(38, 2) AS amount FROM ({facts})),
    medians AS (
        SELECT client_id, list_sort(list(amount))[(count(*) + 1) // 2] AS middle
        FROM facts
        GROUP BY ALL
    ),
    deviations AS (
        SELECT
            client_id,
            middle,
            list_sort(list(abs(amount - middle)))[(count(*) + 1) // 2] AS spread
        FROM facts JOIN medians USING (client_id)
        GROUP BY ALL
    )
SELECT
    transaction_id,
    client_id,
    CAST(amount AS DECIMAL(18, 2)) AS amount,
    CAST(middle AS DECIMAL(18, 2)) AS median_amount,
    spread AS median_deviation,
    (facts.amount - middle)::DOUBLE / spread::DOUBLE AS score
FROM facts JOIN deviations USING (client_id)
WHERE spread > 0 AND facts.amount - middle > 10 * spread

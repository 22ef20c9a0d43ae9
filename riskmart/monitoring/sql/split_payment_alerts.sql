-- Payments below the threshold whose 72-hour window with one counterparty reaches it.
SELECT
    transaction_id,
    client_id,
    counterparty_inn,
    transaction_date,
    count(*) OVER recent AS window_count,
    sum(amount) OVER recent AS window_amount
FROM ({facts})
WHERE transaction_type = 'OUTCOME'
    AND counterparty_inn IS NOT NULL
    AND amount > 0
    AND amount < 1000000
WINDOW recent AS (
    PARTITION BY client_id, counterparty_inn
    ORDER BY transaction_date RANGE INTERVAL 72 HOUR PRECEDING
)
QUALIFY window_count >= 3 AND window_amount >= 1000000

-- Counterparty shares per client and direction.
WITH shares AS (
    SELECT
        client_id,
        transaction_type,
        counterparty_inn,
        sum(amount) AS traded,
        sum(amount)::DOUBLE
            / (sum(sum(amount)) OVER (PARTITION BY client_id, transaction_type))::DOUBLE
            AS part
    FROM ({facts})
    WHERE amount > 0 AND counterparty_inn IS NOT NULL
    GROUP BY client_id, transaction_type, counterparty_inn
)
SELECT
    client_id,
    transaction_type,
    sum(traded) AS total_amount,
    count(*) AS counterparties,
    first(counterparty_inn ORDER BY traded DESC, counterparty_inn) AS top_inn,
    max(part) AS top_share,
    sum(part * part) AS concentration
FROM shares
GROUP BY client_id, transaction_type

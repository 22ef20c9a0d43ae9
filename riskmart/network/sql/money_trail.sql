-- All suspect transfers, found one chain link at a time, and the earliest for each payee.
WITH RECURSIVE
    transfers AS (FROM ({transfers}) WHERE amount > 0),
    suspect AS (
        SELECT payee, transaction_date, transaction_id, payer, amount FROM transfers WHERE anomalous
        UNION
        SELECT
            onward.payee,
            onward.transaction_date,
            onward.transaction_id,
            onward.payer,
            onward.amount
        FROM suspect
        JOIN transfers AS onward
            ON onward.payer = suspect.payee AND onward.transaction_date > suspect.transaction_date
    )
SELECT
    payee AS client_id,
    transaction_date AS reached_at,
    transaction_id,
    payer AS from_client_id,
    amount
FROM suspect
QUALIFY row_number() OVER (PARTITION BY payee ORDER BY transaction_date, transaction_id) = 1

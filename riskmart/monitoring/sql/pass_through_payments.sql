-- Each outgoing payment against the latest receipt of the day before it.
WITH
    facts AS (FROM ({facts}) WHERE amount > 0),
    sourced AS (
        SELECT
            paid.transaction_id AS outcome_id,
            got.transaction_id AS income_id,
            paid.account_id,
            paid.client_id,
            got.transaction_date AS income_at,
            paid.transaction_date AS outcome_at,
            got.amount AS income_amount,
            paid.amount AS outcome_amount
        FROM facts AS paid
        JOIN facts AS got
            ON got.account_id = paid.account_id
            AND got.transaction_date < paid.transaction_date
            AND got.transaction_date >= paid.transaction_date - INTERVAL 24 HOUR
        WHERE paid.transaction_type = 'OUTCOME' AND got.transaction_type = 'INCOME'
        WINDOW newest_first AS (PARTITION BY outcome_id ORDER BY income_at DESC, income_id DESC)
        QUALIFY row_number() OVER newest_first = 1
    )
FROM sourced
WHERE outcome_amount BETWEEN 0.95 * CAST(income_amount AS DECIMAL(30, 2)) AND income_amount

-- The facts that differ from their latest resent version.
WITH resent AS (
    FROM transaction_extracts
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1
)
SELECT
    transaction_id,
    client_id,
    extracted_at,
    concat_ws(
        ',',
        IF(fact.account_id IS DISTINCT FROM resent.account_id, 'account_id', NULL),
        IF(fact.amount != resent.amount, 'amount', NULL),
        IF(fact.description IS DISTINCT FROM resent.description, 'description', NULL),
        IF(fact.transaction_date::DATE != resent.transaction_date::DATE, 'transaction_date', NULL),
        IF(fact.transaction_type IS DISTINCT FROM resent.transaction_type, 'transaction_type', NULL)
    ) AS changed_columns,
    fact.amount AS loaded_amount,
    resent.amount AS current_amount
FROM ({facts}) AS fact
JOIN resent USING (transaction_id)
WHERE changed_columns != ''

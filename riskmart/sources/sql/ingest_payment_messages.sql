-- Each distinct message with its status, and its payment when that is accepted.
WITH documents AS (
    SELECT DISTINCT
        message_id,
        CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END
            AS doc
    FROM payment_messages
),
checked AS (
    SELECT
        *,
        CASE
            WHEN doc IS NULL THEN 'MALFORMED'
            WHEN json_type(doc, '$.transaction_date') = 'VARCHAR'
                AND regexp_full_match(doc ->> 'transaction_date', '\d{4}(-\d\d){2}T\d\d(:\d\d){2}')
                AND try_strptime(doc ->> 'transaction_date', '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                AND json_type(doc, '$.amount') = 'VARCHAR'
                AND regexp_full_match(doc ->> 'amount', '-?\d{1,16}(\.\d{1,2})?')
                AND (
                    coalesce(json_type(doc, '$.account_id'), 'NULL') = 'NULL'
                    OR json_type(doc, '$.account_id') IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(doc ->> 'account_id' AS BIGINT) IS NOT NULL
                )
                AND coalesce(json_type(doc, '$.currency'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(doc, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(doc, '$.counterparty_inn'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(doc ->> 'transaction_type', 'INCOME') IN ('INCOME', 'OUTCOME')
                THEN 'ACCEPTED'
            ELSE 'INVALID'
        END AS status,
        IF(status = 'ACCEPTED', doc, NULL) AS kept
    FROM documents
)
SELECT
    message_id,
    status,
    CAST(kept ->> 'account_id' AS BIGINT) AS account_id,
    CAST(kept ->> 'transaction_date' AS TIMESTAMP) AS transaction_date,
    CAST(kept ->> 'amount' AS DECIMAL(18, 2)) AS amount,
    IF(NOT json_exists(kept, '$.currency'), 'RUB', kept ->> 'currency') AS currency,
    kept ->> 'transaction_type' AS transaction_type,
    kept ->> 'description' AS description,
    kept ->> 'counterparty_inn' AS counterparty_inn
FROM checked

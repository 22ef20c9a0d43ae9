-- Payment ids numbered by their first batch, then by id.
WITH sightings AS (
    SELECT transaction_id, 0 AS batch FROM bank_transactions
    UNION ALL
    SELECT transaction_id, dense_rank() OVER (ORDER BY extracted_at) FROM transaction_extracts
)
SELECT
    transaction_id,
    CAST(min(batch) AS INTEGER) AS batch_no,
    row_number() OVER (ORDER BY min(batch), transaction_id) AS surrogate_key
FROM sightings
GROUP BY transaction_id

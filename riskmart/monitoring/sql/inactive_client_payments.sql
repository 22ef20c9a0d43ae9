-- Each payment's current version against its owner's last state by then.
WITH newest AS (
    FROM (FROM bank_transactions UNION ALL BY NAME FROM transaction_extracts)
    WINDOW newest_first AS (PARTITION BY transaction_id ORDER BY extracted_at DESC NULLS LAST)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT transaction_id, client_id, transaction_date, amount, state.extracted_at AS state_extracted_at
FROM newest
JOIN bank_accounts USING (account_id)
JOIN ({client_states}) AS state USING (client_id)
WHERE state.extracted_at IS NULL OR state.extracted_at <= transaction_date
QUALIFY state_no = max(state_no) OVER (PARTITION BY transaction_id) AND NOT is_active

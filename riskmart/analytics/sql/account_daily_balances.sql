-- Each account's active days, closing at its current balance less all later flows.
SELECT
    account_id,
    balance_date,
    tx_count,
    net_flow,
    current_balance + net_flow
        - sum(net_flow) OVER (PARTITION BY account_id ORDER BY balance_date DESC)
        AS closing_balance
FROM (
    SELECT
        account_id,
        CAST(transaction_date AS DATE) AS balance_date,
        count(*) AS tx_count,
        sum(IF(transaction_type = 'INCOME', amount, -amount)) AS net_flow
    FROM ({payments})
    WHERE transaction_type IN ('INCOME', 'OUTCOME')
    GROUP BY ALL
)
JOIN bank_accounts USING (account_id)

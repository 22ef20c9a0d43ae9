-- Each exported payment once.
SELECT DISTINCT * FROM bank_transactions

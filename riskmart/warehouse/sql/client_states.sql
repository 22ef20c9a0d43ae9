-- Each client's distinct states, numbered from the oldest. The export's state has no time.
SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY extracted_at NULLS FIRST) AS state_no
FROM (FROM bank_clients UNION BY NAME FROM client_extracts)

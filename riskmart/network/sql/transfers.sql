-- The outgoing facts whose counterparty is another client.
SELECT fact.* EXCLUDE (client_id), fact.client_id AS payer, client.client_id AS payee
FROM ({rated_facts}) AS fact
JOIN bank_clients AS client ON inn = counterparty_inn AND client.client_id != fact.client_id
WHERE transaction_type = 'OUTCOME'

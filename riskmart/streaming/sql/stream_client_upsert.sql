-- The client dimension, keyed as it is when all extracts arrive in one batch.
SELECT
    row_number() OVER (ORDER BY bool_and(extracted_at IS NOT NULL), client_id) AS client_sk,
    client_id AS client_id_nk,
    last(company_name ORDER BY state_no) AS company_name,
    first(industry ORDER BY state_no) AS industry,
    last(region ORDER BY state_no) AS region,
    last(is_active ORDER BY state_no) AS is_active,
    max(extracted_at) AS last_extracted_at
FROM ({client_states})
GROUP BY client_id

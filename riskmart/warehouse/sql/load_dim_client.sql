-- The type 1 dimension: industry and load time from the first state, the rest from the last.
SELECT
    row_number() OVER (ORDER BY first(extracted_at ORDER BY state_no) NULLS FIRST, client_id)
        AS client_sk,
    client_id AS client_id_nk,
    last(company_name ORDER BY state_no) AS company_name,
    first(industry ORDER BY state_no) AS industry,
    last(region ORDER BY state_no) AS region,
    coalesce(first(extracted_at ORDER BY state_no), TIMESTAMP '2025-01-01') AS load_date,
    last(is_active ORDER BY state_no) AS is_active
FROM ({client_states})
GROUP BY client_id

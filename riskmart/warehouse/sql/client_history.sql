-- The states that differ from the one before, with their validity periods.
WITH openings AS (
    SELECT *
    FROM (
        SELECT *, to_json((company_name, industry, region, is_active)) AS seen
        FROM ({client_states})
    )
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY client_id ORDER BY state_no)
)
SELECT
    client_id,
    CAST(row_number() OVER versions AS INTEGER) AS version_no,
    company_name,
    industry,
    region,
    is_active,
    extracted_at AS valid_from,
    lead(extracted_at) OVER versions AS valid_to,
    lead(state_no) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY client_id ORDER BY state_no)

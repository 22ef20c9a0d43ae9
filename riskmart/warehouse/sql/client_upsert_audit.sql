-- Each extract's states compared with the preceding and the first state of the same client.
WITH states AS (
    SELECT *, to_json((company_name, region, is_active)) AS updatable FROM ({client_states})
)
SELECT
    state.extracted_at,
    count(*) FILTER (state.state_no = 1) AS inserted,
    count(*) FILTER (state.updatable != earlier.updatable) AS updated,
    count(*) FILTER (state.updatable = earlier.updatable) AS unchanged,
    count(*) FILTER (state.industry IS DISTINCT FROM oldest.industry) AS industry_ignored
FROM states AS state
JOIN states AS oldest ON oldest.client_id = state.client_id AND oldest.state_no = 1
LEFT JOIN states AS earlier
    ON earlier.client_id = state.client_id AND earlier.state_no = state.state_no - 1
WHERE state.extracted_at IS NOT NULL
GROUP BY ALL

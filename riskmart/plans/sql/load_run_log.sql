-- Per run, the lookups passed by the payments that no earlier run had loaded.
WITH
    attempts AS (
        FROM ({run_attempts})
        QUALIFY run_no
            <= coalesce(min(run_no) FILTER (loadable) OVER (PARTITION BY transaction_id), run_no)
    ),
    runs AS (
        SELECT 0 AS run_no, TIMESTAMP '2025-01-01' AS load_time
        UNION ALL
        SELECT CAST(row_number() OVER (ORDER BY extracted_at) AS INTEGER), extracted_at
        FROM (
            SELECT extracted_at FROM client_extracts
            UNION
            SELECT extracted_at FROM transaction_extracts
        )
    )
SELECT
    run_no,
    load_time,
    count(transaction_id) AS source_rows,
    count(*) FILTER (has_account) AS extracted_rows,
    count(*) FILTER (has_client) AS client_matches,
    count(*) FILTER (has_account AND has_type) AS type_matches,
    count(*) FILTER (has_account AND has_date) AS date_matches,
    count(*) FILTER (loadable) AS kept_rows
FROM runs LEFT JOIN attempts USING (run_no)
GROUP BY ALL

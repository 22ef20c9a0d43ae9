-- How many payments pass each lookup.
SELECT
    count(*) AS source_rows,
    count(*) FILTER (NOT no_account) AS extracted_rows,
    count(*) FILTER (NOT no_account AND NOT no_client) AS client_matches,
    count(*) FILTER (NOT no_account AND NOT no_type) AS type_matches,
    count(*) FILTER (NOT no_account AND NOT no_date) AS date_matches,
    count(*) FILTER (NOT rejected) AS kept_rows
FROM ({missed_lookups})

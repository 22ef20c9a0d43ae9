-- Each staged key value that repeats or is already stored.
SELECT
    table_name,
    column_name,
    key_value,
    count(*) AS staged_rows,
    min(row_id) AS first_row_id,
    already_stored
FROM ({staged_keys})
GROUP BY ALL
HAVING count(*) > 1 OR bool_or(already_stored)

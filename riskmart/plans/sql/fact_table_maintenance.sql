-- Control totals per month of the facts of all runs, which no compaction may change.
SELECT
    month_start,
    count(*) AS fact_count,
    count(DISTINCT client_id) AS client_count,
    sum(amount) AS amount_total,
    CAST(sum(length(coalesce(description, ''))) AS BIGINT) AS description_length,
    count(DISTINCT run_no) AS run_count,
    max(run_no) AS last_run_no
FROM ({incremental_facts})
GROUP BY month_start

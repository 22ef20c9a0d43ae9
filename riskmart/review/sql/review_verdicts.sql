-- Past reviews per client by their first answer word, with the client's anomaly flag.
WITH
    facts AS ({facts}),
    answers AS (
        SELECT DISTINCT *, regexp_extract(lower(reply), '(?:^|\PL)(да|нет)(?:\PL|$)', 1) AS answer
        FROM past_reviews
    )
SELECT
    client_id,
    count(*) FILTER (answer = 'да') AS yes_count,
    count(*) FILTER (answer = 'нет') AS no_count,
    count(*) FILTER (coalesce(answer, '') = '') AS unclear_count,
    last(IF(answer = 'да', 'YES', 'NO') ORDER BY reviewed_at, review_id) FILTER (answer != '')
        AS latest_verdict,
    coalesce(max(flag), 0) AS has_anomaly_tx
FROM answers
LEFT JOIN ({client_standing}) USING (client_id)
GROUP BY client_id

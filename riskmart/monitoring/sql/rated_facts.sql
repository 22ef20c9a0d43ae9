-- Each fact with both sides of the anomaly rule in kopecks: amount times count, and the sum.
SELECT
    *,
    CAST(CAST(amount AS DECIMAL(38, 2)) * 100 AS HUGEINT) * count(*) OVER client AS scaled,
    CAST(sum(amount) OVER client * 100 AS HUGEINT) AS kopecks,
    scaled > 10 * kopecks AS anomalous
FROM ({facts})
WINDOW client AS (PARTITION BY client_id)

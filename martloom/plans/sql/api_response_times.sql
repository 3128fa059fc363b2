-- with: attempts
SELECT source, endpoint, count(*) AS calls, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       avg(elapsed_ms) FILTER (http_status IS NOT NULL) AS avg_elapsed_ms,
       max(elapsed_ms) FILTER (http_status IS NOT NULL) AS max_elapsed_ms
FROM attempts
GROUP BY ALL

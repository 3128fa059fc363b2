SELECT source, requests_per_minute, count(recent) AS calls,
       coalesce(max(recent), 0) AS peak_per_minute,
       count(*) FILTER (recent > requests_per_minute) AS calls_over_limit
FROM api_sources
LEFT JOIN (
    SELECT source, count(*) OVER (
               PARTITION BY source ORDER BY epoch_us(fetched_at)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT fetch_id, source, fetched_at FROM api_responses)
) USING (source)
WHERE requests_per_minute IS NOT NULL
GROUP BY source, requests_per_minute

-- with: registered_requests, attempts
SELECT source, endpoint, max(fetched_at) AS last_attempt_at,
       max(fetched_at) FILTER (ok) AS last_success_at,
       epoch(TIMESTAMP '2026-04-10 06:00:00' - last_success_at) / 3600 AS age_hours,
       CASE WHEN last_success_at = last_attempt_at THEN 'current'
            WHEN last_success_at IS NOT NULL THEN 'failing'
            WHEN last_attempt_at IS NOT NULL THEN 'never_succeeded'
            ELSE 'never_called' END AS state
FROM registered_requests LEFT JOIN attempts USING (source, endpoint)
WHERE enabled
GROUP BY source, endpoint

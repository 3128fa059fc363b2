-- with: registered_requests
SELECT 'all' AS selection, * EXCLUDE (enabled) FROM registered_requests WHERE enabled
UNION ALL
SELECT 'by_endpoint', * EXCLUDE (enabled) FROM registered_requests
WHERE enabled AND endpoint = 'posts'
UNION ALL
SELECT 'by_api', * EXCLUDE (enabled) FROM registered_requests
WHERE source = (SELECT min(source) FROM api_sources WHERE enabled IS NOT TRUE)

-- with: attempts
SELECT fetch_id,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS extracted_at,
       source, endpoint, url, record_count, body AS data
FROM attempts
WHERE ok

-- with: registered_requests, attempts
SELECT source, endpoint, request.url, method,
       CASE WHEN method NOT IN ('GET', 'POST') THEN 'bad_method'
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN NOT ok THEN 'bad_json' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', fetched_at, NULL) AS extracted_at,
       if(outcome = 'ok', answer.record_count, NULL) AS record_count
FROM registered_requests AS request
LEFT JOIN (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY source, endpoint ORDER BY fetched_at DESC, fetch_id DESC) = 1
) AS answer USING (source, endpoint)
WHERE enabled

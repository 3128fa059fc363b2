-- with: attempts
SELECT *,
       if(json_type(record, '$.id') LIKE '%BIGINT', try_cast(record ->> '$.id' AS BIGINT), NULL) AS id
FROM (
    SELECT source, endpoint, fetched_at, unnest(range(1, record_count + 1)) AS position,
           unnest(json_extract(payload, '$[*]')) AS record
    FROM (
        SELECT * FROM attempts
        WHERE http_status < 400 AND json_type(payload) = 'ARRAY'
        QUALIFY row_number() OVER (
            PARTITION BY source, endpoint ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
)

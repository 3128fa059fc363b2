-- with: current_records
SELECT source, position, id AS post_id,
       if(json_type(record, '$.userId') LIKE '%BIGINT',
          try_cast(record ->> '$.userId' AS BIGINT), NULL) AS user_id,
       record ->> '$.title' AS title, record ->> '$.body' AS body, fetched_at
FROM current_records
WHERE endpoint = 'posts'

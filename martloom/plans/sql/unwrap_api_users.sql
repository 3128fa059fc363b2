-- with: current_records
SELECT source, position, id AS user_id, record ->> '$.name' AS name,
       record ->> '$.username' AS username, record ->> '$.email' AS email,
       record ->> '$.address.city' AS city, record ->> '$.address.zipcode' AS zipcode,
       try_cast(regexp_extract(record ->> '$.address.geo.lat', '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS latitude,
       try_cast(regexp_extract(record ->> '$.address.geo.lng', '^-?\d+(\.\d+)?$') AS DOUBLE)
           AS longitude,
       record ->> '$.company.name' AS company_name
FROM current_records
WHERE endpoint = 'users'

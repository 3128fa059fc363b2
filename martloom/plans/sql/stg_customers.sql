SELECT * REPLACE (lower(email) AS email, created_at::DATE AS created_at),
       TIMESTAMP '2026-04-10 06:00:00' AS loaded_at
FROM raw_customers

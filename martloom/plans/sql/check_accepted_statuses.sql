SELECT status, count(*) AS n_records
FROM raw_orders
WHERE status NOT IN ('completed', 'pending', 'cancelled')
GROUP BY status

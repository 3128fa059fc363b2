SELECT 'order_id' AS column_name, * FROM raw_orders WHERE order_id IS NULL
UNION ALL SELECT 'customer_id', * FROM raw_orders WHERE customer_id IS NULL
UNION ALL SELECT 'order_date', * FROM raw_orders WHERE order_date IS NULL

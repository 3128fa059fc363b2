SELECT order_id, customer_id, order_date, product_name, quantity, unit_price,
       (quantity * unit_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS line_total,
       status, TIMESTAMP '2026-04-10 06:00:00' AS loaded_at
FROM raw_orders

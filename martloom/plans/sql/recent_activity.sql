-- with: current_orders
SELECT order_id, row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS position,
       order_date, customer_id, customer_name, product_name, status,
       (quantity * unit_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS line_total
FROM current_orders LEFT JOIN raw_customers USING (customer_id)
WHERE order_date IS NOT NULL
QUALIFY position <= 20

-- with: build_customer_orders
SELECT customer_id, total_orders, total_revenue, customer_segment
FROM build_customer_orders
WHERE total_orders > 0

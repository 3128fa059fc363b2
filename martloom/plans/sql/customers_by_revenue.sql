-- with: build_customer_orders
SELECT customer_id, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS position,
       * EXCLUDE (customer_id, updated_at)
FROM build_customer_orders

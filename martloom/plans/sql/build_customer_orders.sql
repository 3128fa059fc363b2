-- with: order_lines
SELECT customer_id, customer_name, lower(email) AS email, city, country,
       created_at::DATE AS customer_since,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'pending') AS pending_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       coalesce(sum(earned), 0) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN count(ingested_at) = 0 THEN 'No Orders'
            WHEN total_orders = 1 THEN 'New'
            WHEN total_orders IN (2, 3, 4, 5) THEN 'Regular'
            ELSE 'VIP' END AS customer_segment,
       TIMESTAMP '2026-04-10 06:00:00' AS updated_at
FROM raw_customers LEFT JOIN order_lines USING (customer_id)
GROUP BY customer_id, customer_name, email, city, country, created_at

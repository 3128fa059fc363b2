-- with: stg_orders
SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'pending') AS pending_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       sum(if(status = 'completed', line_total, 0)) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       TIMESTAMP '2026-04-10 06:00:00' AS updated_at
FROM stg_orders
GROUP BY customer_id

-- with: build_customer_orders
SELECT customer_segment, count(*) AS customer_count, sum(total_revenue) AS segment_revenue,
       avg(total_orders) AS avg_orders,
       row_number() OVER (ORDER BY count(*) DESC, customer_segment) AS count_position,
       row_number() OVER (ORDER BY sum(total_revenue) DESC, customer_segment) AS revenue_position,
       row_number() OVER (ORDER BY max(total_revenue) DESC, customer_segment) AS menu_position
FROM build_customer_orders
GROUP BY customer_segment

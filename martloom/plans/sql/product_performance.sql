-- with: order_lines
SELECT product_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity) FILTER (status = 'completed'), 0)::BIGINT AS units_sold,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders, sum(earned) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, product_name) AS position
FROM order_lines
WHERE product_name IS NOT NULL
GROUP BY product_name

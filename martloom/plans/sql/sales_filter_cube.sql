-- with: order_lines, build_customer_orders
SELECT grouping(month, customer_segment, category)::BIGINT AS rolled_up,
       month, customer_segment, category,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS customers,
       sum(earned) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_lines)
JOIN build_customer_orders USING (customer_id)
LEFT JOIN (
    SELECT product_name, first(category ORDER BY product_id) AS category
    FROM raw_products GROUP BY product_name
) USING (product_name)
GROUP BY CUBE (month, customer_segment, category)
HAVING count(*) > 0

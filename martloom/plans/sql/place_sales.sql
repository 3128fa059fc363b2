-- with: order_lines
SELECT place_id, order_date, count(DISTINCT order_id) AS total_orders, sum(earned) AS revenue
FROM order_lines JOIN raw_customers USING (customer_id) JOIN places USING (city, country)
WHERE order_date IS NOT NULL
GROUP BY ALL

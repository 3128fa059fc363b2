-- with: order_lines, newest_days
SELECT 'orders_summary' AS mart, count(DISTINCT [customer_id]) AS row_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       coalesce(sum(earned), 0) AS revenue
FROM order_lines
UNION ALL
SELECT 'customer_orders', count(DISTINCT customer_id), min(order_date), max(order_date),
       coalesce(sum(earned), 0)
FROM raw_customers LEFT JOIN order_lines USING (customer_id)
UNION ALL
SELECT 'weather_daily', count(*), min(forecast_date), max(forecast_date), NULL FROM newest_days

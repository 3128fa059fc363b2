-- with: order_lines, build_customer_orders
SELECT monday::DATE AS week_start, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(earned), 0) AS revenue
FROM generate_series(DATE '2025-09-29', DATE '2026-03-31', INTERVAL 7 DAY) AS weeks (monday)
LEFT JOIN (
    SELECT * FROM order_lines
    WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
      AND product_name IN (SELECT product_name FROM raw_products WHERE category = 'Rainwear')
      AND customer_id IN (
          SELECT customer_id FROM build_customer_orders WHERE customer_segment = 'VIP')
) ON date_trunc('week', order_date) = monday
GROUP BY monday

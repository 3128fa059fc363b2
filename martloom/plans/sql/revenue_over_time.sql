-- with: order_lines
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (status = 'completed') AS completed_orders, sum(earned) AS revenue,
       revenue::DOUBLE / nullif(completed_orders, 0) AS avg_order_value
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM order_lines)
WHERE order_date IS NOT NULL
GROUP BY grain, period_start

-- with: order_lines
SELECT customer_id, month, sum(earned) AS revenue,
       sum(sum(earned)) OVER history AS lifetime_value,
       date_diff('month', min(month) OVER history, month) AS months_since_first
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_lines)
WHERE customer_id IS NOT NULL AND month IS NOT NULL
GROUP BY customer_id, month
WINDOW history AS (PARTITION BY customer_id ORDER BY month)

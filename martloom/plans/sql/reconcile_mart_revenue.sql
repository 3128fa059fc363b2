-- with: order_lines
SELECT date_trunc('month', order_date)::DATE AS month,
       CASE WHEN o.customer_id IS NULL THEN 'no_customer'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            ELSE 'in_mart' END AS bucket,
       count(*) AS order_rows, count(DISTINCT o.customer_id) AS customers, sum(earned) AS revenue
FROM order_lines AS o LEFT JOIN raw_customers AS c ON o.customer_id = c.customer_id
GROUP BY ALL

SELECT label AS status, count(*) AS order_count,
       (sum(count(*)) OVER (ORDER BY place) - count(*))::BIGINT AS x1,
       (sum(count(*)) OVER (ORDER BY place))::BIGINT AS x2
FROM raw_orders
JOIN raw_customers USING (customer_id)
JOIN (VALUES (1, 'Completed'), (2, 'Pending'), (3, 'Cancelled')) AS stack (place, label)
  ON raw_orders.status = lower(label)
GROUP BY place, label

SELECT order_id, count(*) AS n_records,
       count(DISTINCT (customer_id, order_date, product_name, quantity, unit_price, status))
           AS n_versions
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1

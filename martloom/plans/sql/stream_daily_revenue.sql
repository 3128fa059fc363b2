-- with: current_orders
SELECT order_date, count(*) AS total_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'pending') AS pending_orders,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)) FILTER (status = 'completed'), 0)
           AS revenue
FROM current_orders
WHERE order_date IS NOT NULL
GROUP BY order_date

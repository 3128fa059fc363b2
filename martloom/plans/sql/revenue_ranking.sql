-- with: customers_by_revenue
SELECT customer_id, customer_name, customer_segment, total_orders, total_revenue,
       position AS revenue_position,
       row_number() OVER (ORDER BY total_orders DESC, position) AS orders_position,
       total_revenue::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE AS revenue_share,
       (2000 * cents + sum(cents) OVER ()) // (2 * sum(cents) OVER ()) / 10 AS revenue_pct
FROM (SELECT *, (total_revenue * 100)::HUGEINT AS cents FROM customers_by_revenue)
WHERE total_revenue > 0

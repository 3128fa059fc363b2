-- with: build_customer_orders
SELECT city, country, count(*) AS customers, sum(total_revenue) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, city, country) AS position
FROM build_customer_orders
GROUP BY city, country

-- with: build_customer_orders
SELECT customer_id, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS position,
       customer_name, email, city, customer_segment, total_orders, total_revenue,
       completed_orders, pending_orders,
       if(total_revenue = 0, '—', '$' || regexp_replace(
           reverse(regexp_replace(reverse(total_revenue::VARCHAR), '(\d{3})\B', '\1,', 'g')),
           '\.?0*$', '')) AS revenue_label
FROM build_customer_orders
WHERE customer_segment = 'Regular'

-- with: build_customer_orders
SELECT *, '$' || reverse(regexp_replace(reverse(total_revenue::VARCHAR), '(\d{3})\B', '\1,', 'g'))
              AS revenue_label
FROM (
    SELECT count(*) AS total_customers,
           count(*) FILTER (c.total_orders > 0) AS active_customers,
           coalesce(sum(c.total_revenue), 0) AS total_revenue,
           coalesce(sum(c.total_orders), 0)::BIGINT AS total_orders,
           sum(c.total_revenue)::DOUBLE / nullif(sum(completed_orders), 0) AS avg_order_value
    FROM build_customer_orders AS c
)

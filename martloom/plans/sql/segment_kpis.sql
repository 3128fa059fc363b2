-- with: build_customer_orders
SELECT segment_filter, count(customer_id) AS customers_shown,
       coalesce(sum(total_revenue), 0) AS total_revenue,
       coalesce((20 * sum(total_orders) + customers_shown) // nullif(2 * customers_shown, 0), 0) / 10
           AS avg_orders
FROM (VALUES ('All'), ('No Orders'), ('New'), ('Regular'), ('VIP')) AS choices (segment_filter)
LEFT JOIN build_customer_orders ON segment_filter IN ('All', customer_segment)
GROUP BY segment_filter

-- with: build_customer_orders
SELECT *,
       coalesce((200 * completed_orders + total_orders) // nullif(2 * total_orders, 0), 0)
           AS completion_rate
FROM (
    SELECT coalesce(sum(c.total_orders), 0)::BIGINT AS total_orders,
           coalesce(sum(c.total_revenue), 0) AS total_revenue,
           coalesce(sum(c.completed_orders), 0)::BIGINT AS completed_orders,
           coalesce(sum(c.pending_orders), 0)::BIGINT AS pending_orders,
           coalesce(sum(c.cancelled_orders), 0)::BIGINT AS cancelled_orders,
           coalesce(avg(c.total_revenue), 0) AS avg_customer_value
    FROM build_customer_orders AS c
)

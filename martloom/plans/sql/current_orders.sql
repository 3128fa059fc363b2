-- The current version of each order, and when the order was first seen.
SELECT *, min(ingested_at) OVER (PARTITION BY order_id) AS first_ingested_at
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, status, customer_id, order_date, product_name, quantity, unit_price
) = 1

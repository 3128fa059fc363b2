-- with: order_lines
WITH judged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order_id'
                   WHEN customer_id IS NULL THEN 'missing_customer_id'
                   WHEN order_date IS NULL THEN 'missing_order_date'
                   WHEN status NOT IN ('completed', 'pending', 'cancelled') THEN 'unknown_status'
              END AS fault,
           row_number() OVER (
               PARTITION BY order_id, fault
               ORDER BY ingested_at DESC, status, customer_id, order_date, product_name, quantity,
                        unit_price) AS version
    FROM order_lines
)
SELECT date_trunc('month', ingested_at)::DATE AS load_month,
       coalesce(fault, 'superseded') AS reason, count(*) AS order_rows, sum(earned) AS revenue
FROM judged
WHERE fault IS NOT NULL OR version > 1
GROUP BY ALL

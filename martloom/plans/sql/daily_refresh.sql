-- with: order_lines, daily_readings
WITH clean AS (
    SELECT * FROM order_lines
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND (status IS NULL OR status IN ('completed', 'pending', 'cancelled'))
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, status, customer_id, order_date, product_name, quantity,
                 unit_price) = 1
)
SELECT 'orders_clean' AS table_name, count(*) AS row_count, coalesce(sum(earned), 0) AS revenue
FROM clean
UNION ALL SELECT 'orders_rejected', count(*), coalesce(sum(earned), 0)
FROM (SELECT * FROM order_lines EXCEPT ALL SELECT * FROM clean)
UNION ALL SELECT 'orders_summary', count(DISTINCT customer_id), coalesce(sum(earned), 0)
FROM clean
UNION ALL SELECT 'customer_orders', count(DISTINCT customer_id), coalesce(sum(earned), 0)
FROM raw_customers LEFT JOIN clean USING (customer_id)
UNION ALL SELECT 'weather_daily', count(DISTINCT (latitude, longitude, forecast_date)), NULL
FROM daily_readings WHERE keyed AND high + low + rain + wind IS NOT NULL

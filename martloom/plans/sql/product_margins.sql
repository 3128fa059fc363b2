-- with: order_lines
SELECT product_id, product_name, category, supplier,
       sum(quantity)::BIGINT AS units_sold, sum(earned) AS revenue,
       units_sold * (product.unit_price - cost_price) AS list_margin,
       revenue::DOUBLE - units_sold * cost_price AS realized_margin
FROM order_lines
JOIN (
    SELECT * FROM raw_products QUALIFY product_id = min(product_id) OVER (PARTITION BY product_name)
) AS product USING (product_name)
WHERE status = 'completed' AND quantity IS NOT NULL AND order_lines.unit_price IS NOT NULL
GROUP BY product_id, product_name, category, supplier, product.unit_price, cost_price

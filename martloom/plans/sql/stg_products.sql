SELECT * EXCLUDE (supplier),
       unit_price - cost_price AS margin,
       round(margin / nullif(unit_price, 0) * 100 * 100) / 100 + 0 AS margin_pct,
       supplier, TIMESTAMP '2026-04-10 06:00:00' AS loaded_at
FROM raw_products

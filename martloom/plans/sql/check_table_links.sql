WITH pointers (link, key, found) AS (
    SELECT 1, customer_id::VARCHAR, customer_id IN (SELECT customer_id FROM raw_customers)
    FROM raw_orders
    UNION ALL SELECT 2, product_name, product_name IN (SELECT product_name FROM raw_products)
    FROM raw_orders
    UNION ALL SELECT 3, city || chr(0) || country, place_id IS NOT NULL
    FROM raw_customers LEFT JOIN places USING (city, country)
    UNION ALL SELECT 4, place_id, place_id IN (SELECT place_id FROM places) FROM transit_sites
    UNION ALL SELECT 5, site_id, site_id IN (SELECT site_id FROM transit_sites)
    FROM departure_envelopes
    UNION ALL SELECT 6, source, source IN (SELECT source FROM api_sources) FROM api_responses
)
SELECT table_name, points_at, count(key) AS linked_rows, count(DISTINCT key) AS linked_keys,
       count(key) FILTER (found IS NOT TRUE) AS dangling_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS dangling_keys
FROM (
    VALUES (1, 'raw_orders', 'raw_customers'), (2, 'raw_orders', 'raw_products'),
           (3, 'raw_customers', 'places'), (4, 'transit_sites', 'places'),
           (5, 'departure_envelopes', 'transit_sites'), (6, 'api_responses', 'api_sources')
) AS links (link, table_name, points_at)
LEFT JOIN pointers USING (link)
GROUP BY table_name, points_at

SELECT *, row_count >= 1 AS passed
FROM (
    SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'places', count(*) FROM places
    UNION ALL SELECT 'forecast_envelopes', count(*) FROM forecast_envelopes
    UNION ALL SELECT 'transit_sites', count(*) FROM transit_sites
    UNION ALL SELECT 'departure_envelopes', count(*) FROM departure_envelopes
    UNION ALL SELECT 'api_sources', count(*) FROM api_sources
    UNION ALL SELECT 'api_responses', count(*) FROM api_responses
    UNION ALL SELECT 'landing_files', count(*) FROM landing_files
    UNION ALL SELECT 'storage_objects', count(*) FROM storage_objects
    UNION ALL SELECT 'run_log', count(*) FROM run_log
)

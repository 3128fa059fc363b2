-- with: check_orders_suite, daily_readings
WITH forecast AS (
    SELECT DISTINCT * FROM daily_readings
    WHERE fetch_id IN (
        SELECT last(fetch_id ORDER BY extracted_at, fetch_id)
        FROM forecast_envelopes GROUP BY endpoint)
), faults AS (
    SELECT (SELECT count(*) FROM check_orders_suite WHERE NOT passed) AS in_orders,
           len(list_filter(
               [count(forecast_date), count(latitude), count(longitude),
                count(high), count(low), count(rain), count(wind)],
               lambda filled: filled < any_value(size)))
           + (count(*) FILTER (keyed)
              > count(DISTINCT (latitude, longitude, forecast_date)) FILTER (keyed))::BIGINT
               AS in_weather
    FROM (SELECT *, count(*) OVER () AS size FROM forecast)
), models (model, blocked, own, size) AS (
    SELECT 'stg_orders', false, in_orders, (SELECT count(*) FROM raw_orders) FROM faults
    UNION ALL SELECT 'stg_customers', false, 0, count(*) FROM raw_customers
    UNION ALL SELECT 'stg_products', false, 0, count(*) FROM raw_products
    UNION ALL SELECT 'orders_summary', in_orders > 0, 0,
                     (SELECT count(DISTINCT [customer_id]) FROM raw_orders) FROM faults
    UNION ALL SELECT 'customer_orders', in_orders > 0, 0,
                     (SELECT count(*) FROM raw_customers) FROM faults
    UNION ALL SELECT 'stg_weather_forecast', false, in_weather,
                     (SELECT count(*) FROM forecast) FROM faults
    UNION ALL SELECT 'weather_daily', in_weather > 0, 0, (SELECT count(*) FROM forecast) FROM faults
)
SELECT model, CASE WHEN blocked THEN 'skipped' WHEN own > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(blocked, NULL, own) AS failed_tests, if(blocked, NULL, size) AS row_count
FROM models

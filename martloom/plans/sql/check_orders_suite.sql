-- with: check_unique_order_ids, check_accepted_statuses
SELECT 'stg_orders' AS model, *, failures = 0 AS passed
FROM (
    SELECT column_name, 'not_null' AS test, failures
    FROM (SELECT count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_date'])) FROM raw_orders)
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_id', 'unique', count(*) FROM check_unique_order_ids
    UNION ALL SELECT 'status', 'accepted_values', count(*) FROM check_accepted_statuses
)

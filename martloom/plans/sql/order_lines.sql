-- Every order row with the revenue that it earns: its total if it is completed, otherwise 0.
SELECT *,
       coalesce(if(status = 'completed', quantity * unit_price::DECIMAL(38, 2), 0), 0)
           ::DECIMAL(38, 2) AS earned
FROM raw_orders

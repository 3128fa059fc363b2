-- with: place_sales, place_weather
SELECT w.place_id, high, rain, isodow(forecast_date) > 5 AS is_weekend,
       coalesce(total_orders, 0) AS total_orders, coalesce(revenue, 0) AS revenue
FROM place_weather AS w
LEFT JOIN place_sales AS s ON s.place_id = w.place_id AND order_date = forecast_date
WHERE high IS NOT NULL AND rain IS NOT NULL
  AND forecast_date <= (SELECT max(order_date) FROM raw_orders)

-- with: place_sales, place_weather
SELECT s.*, w.place_id IS NOT NULL AS has_weather, high AS temperature_max_c,
       low AS temperature_min_c, rain AS precipitation_mm, wind AS wind_speed_max_kmh
FROM place_sales AS s
LEFT JOIN place_weather AS w ON s.place_id = w.place_id AND order_date = forecast_date

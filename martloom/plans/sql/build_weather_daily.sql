-- with: newest_days
SELECT forecast_date, latitude, longitude, timezone, elevation_m,
       high AS temperature_max_c, low AS temperature_min_c, mean AS temperature_avg_c,
       high - low AS temperature_range_c, temperature_category,
       rain AS precipitation_mm, precipitation_category, (rain > 0) IS TRUE AS has_precipitation,
       wind AS wind_speed_max_kmh, wind_category,
       year(forecast_date) AS year, month(forecast_date) AS month, day(forecast_date) AS day,
       dayofweek(forecast_date) AS day_of_week, isodow(forecast_date) > 5 AS is_weekend,
       comfort AS weather_comfort_score,
       extracted_at, TIMESTAMP '2026-04-10 06:00:00' AS updated_at
FROM newest_days

-- with: daily_readings
SELECT forecast_date, latitude, longitude, timezone, elevation_m,
       high AS temperature_max_c, low AS temperature_min_c, mean AS temperature_avg_c,
       rain AS precipitation_mm, wind AS wind_speed_max_kmh,
       precipitation_category, temperature_category,
       extracted_at, TIMESTAMP '2026-04-10 06:00:00' AS loaded_at
FROM daily_readings

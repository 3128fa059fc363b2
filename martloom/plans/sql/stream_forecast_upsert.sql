-- with: newest_days
SELECT latitude, longitude, forecast_date, high AS temperature_max_c, low AS temperature_min_c,
       rain AS precipitation_mm, wind AS wind_speed_max_kmh,
       fetch_id, extracted_at, first_extracted_at
FROM newest_days

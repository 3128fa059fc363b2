-- with: current_forecast_days
SELECT latitude, longitude, forecast_date, mean AS temperature_avg_c, temperature_category,
       rain AS precipitation_mm, precipitation_category, wind AS wind_speed_max_kmh, wind_category,
       comfort AS weather_comfort_score
FROM current_forecast_days
WHERE day_no = 1

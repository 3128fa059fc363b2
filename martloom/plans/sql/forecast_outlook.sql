-- with: current_forecast_days
SELECT latitude, longitude, forecast_date, day_no, mean AS temperature_avg_c,
       rain AS precipitation_mm, comfort AS weather_comfort_score
FROM current_forecast_days
WHERE day_no <= 7

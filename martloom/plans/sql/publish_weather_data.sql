-- with: build_weather_daily, forecast_outlook
SELECT latitude, longitude, forecast_date, day_no AS outlook_day, tenths[1] AS temperature_label,
       tenths[2] AS precipitation_label, tenths[3] AS wind_label,
       coalesce(if(comfort < 0, '-', '') || printf('%.0f', abs(round(comfort))), '—') AS comfort_label
FROM (
    SELECT latitude, longitude, forecast_date, weather_comfort_score AS comfort,
           list_transform([temperature_avg_c, precipitation_mm, wind_speed_max_kmh], lambda x:
               coalesce(if(x < 0, '-', '') || printf('%.1f', abs(round(10 * x)) / 10), '—')) AS tenths
    FROM build_weather_daily
) LEFT JOIN forecast_outlook USING (latitude, longitude, forecast_date)

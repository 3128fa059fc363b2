-- with: weather_hourly
SELECT latitude, longitude, forecast_time::DATE AS forecast_date, count(*) AS hours,
       max(temperature_c) AS temperature_max_c, min(temperature_c) AS temperature_min_c,
       sum(precipitation_mm) AS precipitation_mm, max(wind_speed_kmh) AS wind_speed_max_kmh,
       avg(humidity_pct) AS humidity_avg_pct
FROM weather_hourly
GROUP BY ALL

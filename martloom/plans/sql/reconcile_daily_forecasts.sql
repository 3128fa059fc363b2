-- with: weather_hourly_rollup, newest_days
SELECT latitude, longitude, count(*) AS days,
       avg(abs(high - temperature_max_c)) AS temperature_max_c_gap,
       avg(abs(low - temperature_min_c)) AS temperature_min_c_gap,
       avg(abs(rain - precipitation_mm)) AS precipitation_mm_gap,
       avg(abs(wind - wind_speed_max_kmh)) AS wind_speed_max_kmh_gap
FROM newest_days
JOIN weather_hourly_rollup USING (latitude, longitude, forecast_date)
WHERE hours = 24
GROUP BY ALL

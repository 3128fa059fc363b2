-- with: newest_days
SELECT latitude, longitude, isodow(forecast_date) > 5 AS is_weekend,
       count(*) AS days, count(*) FILTER (rain > 0) AS wet_days,
       avg(mean) AS avg_temperature_c, avg(rain) AS avg_precipitation_mm,
       avg(wind) AS avg_wind_kmh, avg(comfort) AS avg_comfort
FROM newest_days
GROUP BY ALL

-- with: weather_hourly
SELECT latitude, longitude, forecast_time::DATE AS forecast_date, count(*) AS hours,
       min(felt) AS feels_like_min_c, max(felt) AS feels_like_max_c
FROM (
    SELECT *,
           humidity_pct / 100 * 6.105 * exp(17.27 * temperature_c / (237.7 + temperature_c))
               AS vapour,
           temperature_c + 0.33 * vapour - 0.70 * wind_speed_kmh / 3.6 - 4 AS felt
    FROM weather_hourly
    WHERE temperature_c BETWEEN -50 AND 50
)
WHERE felt IS NOT NULL
GROUP BY ALL

-- with: newest_days
SELECT latitude, longitude, forecast_date,
       row_number() OVER (PARTITION BY latitude, longitude ORDER BY forecast_date) AS day_no,
       strftime(forecast_date, '%a, %b %-d') AS date_label,
       if(isodow(forecast_date) > 5, 'Yes', 'No') AS weekend_label,
       low AS temp_min, mean AS temp_avg, high AS temp_max, temperature_category AS temp_category,
       rain AS precipitation, precipitation_category AS precip_category,
       CASE WHEN rain > 5 THEN 'high' WHEN rain > 0 THEN 'low' ELSE 'none' END AS precip_intensity,
       wind, wind_category, comfort,
       CASE WHEN comfort >= 70 THEN 'Good' WHEN comfort >= 30 THEN 'Moderate' ELSE 'Poor' END
           AS comfort_zone
FROM newest_days

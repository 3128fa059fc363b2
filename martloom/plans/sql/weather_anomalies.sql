-- with: newest_days
SELECT latitude, longitude, today.forecast_date, today.high AS temperature_max_c,
       count(past.high) AS baseline_days, avg(past.high) AS baseline_mean,
       (today.high - baseline_mean) / stddev_samp(past.high) AS z_score
FROM newest_days AS today JOIN newest_days AS past USING (latitude, longitude)
WHERE today.forecast_date - past.forecast_date BETWEEN 1 AND 14
GROUP BY latitude, longitude, today.forecast_date, today.high
HAVING baseline_days >= 7 AND count(DISTINCT past.high) > 1 AND abs(z_score) > 3

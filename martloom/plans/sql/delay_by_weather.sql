-- with: departures_with_weather
SELECT transport_mode, precipitation_category, count(*) AS departures,
       count(*) FILTER (is_delayed) AS delayed, avg(delay_minutes) AS avg_delay_minutes
FROM departures_with_weather
WHERE has_weather AND delay_minutes IS NOT NULL
GROUP BY ALL

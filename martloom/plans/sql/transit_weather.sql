-- with: departures_with_weather
SELECT journey_id, stop_point_id, scheduled, site_id, delay_minutes, has_weather,
       high AS temperature_max_c, rain AS precipitation_mm, wind AS wind_speed_max_kmh
FROM departures_with_weather

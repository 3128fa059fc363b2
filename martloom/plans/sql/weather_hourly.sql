SELECT latitude, longitude, try_strptime(time_text, '%Y-%m-%dT%H:%M') AS forecast_time,
       temperature_c, precipitation_mm, wind_speed_kmh, humidity_pct, extracted_at
FROM (
    SELECT fetch_id, extracted_at, data.latitude, data.longitude,
           generate_subscripts(data.hourly.time, 1) AS position,
           unnest(data.hourly.time) AS time_text,
           unnest(data.hourly.temperature_2m) AS temperature_c,
           unnest(data.hourly.precipitation) AS precipitation_mm,
           unnest(data.hourly.wind_speed_10m) AS wind_speed_kmh,
           unnest(data.hourly.relative_humidity_2m) AS humidity_pct
    FROM forecast_envelopes
)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND forecast_time IS NOT NULL
  AND regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, time_text
    ORDER BY extracted_at DESC, fetch_id DESC, position DESC) = 1

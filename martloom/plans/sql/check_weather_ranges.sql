WITH lists (fetch_id, data, measure, times, readings) AS (
    SELECT fetch_id, data,
           unnest(['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum']), data.daily.time,
           unnest([data.daily.temperature_2m_max, data.daily.temperature_2m_min,
                   data.daily.precipitation_sum])
    FROM forecast_envelopes
    UNION ALL
    SELECT fetch_id, data, unnest(['temperature_2m', 'precipitation']), data.hourly.time,
           unnest([data.hourly.temperature_2m, data.hourly.precipitation])
    FROM forecast_envelopes
)
SELECT DISTINCT *
FROM (
    SELECT fetch_id, measure, generate_subscripts(readings, 1) AS position,
           data.latitude, data.longitude, unnest(times) AS time_text, unnest(readings) AS reading
    FROM lists
)
WHERE if(measure LIKE 'temperature%', abs(reading) > 50, reading < 0)

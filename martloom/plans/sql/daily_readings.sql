-- Every position of every forecast's daily lists, with all that is derived from it.
SELECT *,
       if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d') AND time_text >= '0001',
          try_cast(time_text AS DATE), NULL) AS forecast_date,
       round((high + low) / 2 * 10) / 10 + 0 AS mean,
       round((50 + mean * 1.5 - rain * 5 - wind * 0.3) * 10) / 10 + 0 AS comfort,
       CASE WHEN high < 0 THEN 'freezing' WHEN high < 10 THEN 'cold' WHEN high < 20 THEN 'mild'
            WHEN high < 30 THEN 'warm' ELSE 'hot' END AS temperature_category,
       CASE WHEN rain > 10 THEN 'heavy_precipitation' WHEN rain > 2 THEN 'moderate_precipitation'
            WHEN rain > 0 THEN 'light_precipitation' ELSE 'dry' END AS precipitation_category,
       CASE WHEN wind < 5 THEN 'calm' WHEN wind < 20 THEN 'light' WHEN wind < 40 THEN 'moderate'
            WHEN wind < 60 THEN 'strong' ELSE 'very_strong' END AS wind_category,
       latitude IS NOT NULL AND longitude IS NOT NULL AND forecast_date IS NOT NULL AS keyed
FROM (
    SELECT fetch_id, extracted_at, data.latitude, data.longitude, data.timezone,
           data.elevation AS elevation_m,
           unnest(range(1, 1 + greatest(
               len(data.daily.time), len(data.daily.temperature_2m_max),
               len(data.daily.temperature_2m_min), len(data.daily.precipitation_sum),
               len(data.daily.wind_speed_10m_max)))) AS position,
           unnest(data.daily.time) AS time_text,
           unnest(data.daily.temperature_2m_max) AS high,
           unnest(data.daily.temperature_2m_min) AS low,
           unnest(data.daily.precipitation_sum) AS rain,
           unnest(data.daily.wind_speed_10m_max) AS wind
    FROM forecast_envelopes
)

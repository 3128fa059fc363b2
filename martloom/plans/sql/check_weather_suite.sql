-- with: stg_weather_forecast, build_weather_daily
WITH days AS (
    SELECT 'stg_weather_forecast' AS model, * FROM stg_weather_forecast
    UNION ALL BY NAME SELECT 'weather_daily' AS model, * FROM build_weather_daily
), required AS (
    SELECT ['forecast_date', 'latitude', 'longitude', 'temperature_max_c', 'temperature_min_c',
            'precipitation_mm', 'wind_speed_max_kmh'] AS names
), models (model, own_band) AS (
    VALUES ('stg_weather_forecast', 'precipitation_category'), ('weather_daily', 'wind_category')
), tests (model, column_name, test) AS (
    SELECT model, unnest((SELECT names FROM required)), 'not_null' FROM models
    UNION ALL SELECT model, 'forecast_date', 'unique' FROM models
    UNION ALL SELECT model, unnest(['temperature_category', own_band]), 'accepted_values' FROM models
), faults (model, column_name, test, failed) AS (
    SELECT model, unnest((SELECT names FROM required)), 'not_null',
           unnest([forecast_date IS NULL, latitude IS NULL, longitude IS NULL,
                   temperature_max_c IS NULL, temperature_min_c IS NULL,
                   precipitation_mm IS NULL, wind_speed_max_kmh IS NULL])
    FROM days
    UNION ALL
    SELECT model, 'forecast_date', 'unique', count(*) > 1
    FROM days
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND forecast_date IS NOT NULL
    GROUP BY model, latitude, longitude, forecast_date
)
SELECT model, column_name, test, count(*) FILTER (failed) AS failures, failures = 0 AS passed
FROM tests LEFT JOIN faults USING (model, column_name, test)
GROUP BY model, column_name, test

-- with: daily_readings
WITH per_fetch AS (
    SELECT * FROM daily_readings
    WHERE keyed AND high IS NOT NULL AND rain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, forecast_date ORDER BY position DESC) = 1
), earlier AS (
    SELECT *, first(high) OVER newest AS final_high, first(rain) OVER newest AS final_rain
    FROM per_fetch
    WINDOW newest AS (
        PARTITION BY latitude, longitude, forecast_date ORDER BY extracted_at DESC, fetch_id DESC)
    QUALIFY row_number() OVER newest > 1
)
SELECT forecast_date - extracted_at::DATE AS lead_days, count(*) AS comparisons,
       avg(high - final_high) AS temperature_bias, avg(abs(high - final_high)) AS temperature_mae,
       avg(abs(rain - final_rain)) AS precipitation_mae,
       count(*) FILTER ((rain > 0) <> (final_rain > 0)) AS wet_flips
FROM earlier
GROUP BY lead_days

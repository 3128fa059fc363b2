-- with: daily_readings
SELECT *, min(extracted_at) OVER (PARTITION BY latitude, longitude, forecast_date)
              AS first_extracted_at
FROM daily_readings
WHERE keyed
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, forecast_date
    ORDER BY extracted_at DESC, fetch_id DESC, position DESC) = 1

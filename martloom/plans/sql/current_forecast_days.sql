-- with: newest_days
SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY forecast_date) AS day_no
FROM newest_days
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY extracted_at, fetch_id)
    FROM forecast_envelopes GROUP BY data.latitude, data.longitude)

-- with: sightings
SELECT journey_id, stop_point_id, scheduled, site_id, stop_name, line_id, line_designation,
       transport_mode, direction_code, destination, state, expected, delay_minutes,
       (delay_minutes > 2) IS TRUE AS is_delayed,
       CASE WHEN delay_minutes > 5 THEN 'significant_delay'
            WHEN delay_minutes > 2 THEN 'slight_delay'
            WHEN delay_minutes <= 2 THEN 'on_time' END AS delay_category,
       CASE WHEN hour(scheduled) BETWEEN 6 AND 8 THEN 'morning_rush'
            WHEN hour(scheduled) BETWEEN 9 AND 14 THEN 'midday'
            WHEN hour(scheduled) BETWEEN 15 AND 18 THEN 'evening_rush'
            ELSE 'night' END AS time_of_day
FROM sightings
WHERE journey_id IS NOT NULL AND stop_point_id IS NOT NULL AND scheduled IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY journey_id, stop_point_id, scheduled
    ORDER BY extracted_at DESC, fetch_id DESC, position DESC) = 1

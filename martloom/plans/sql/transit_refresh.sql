-- with: stg_transit_lines, sightings, place_weather
WITH clean AS (
    SELECT DISTINCT source, line_id FROM stg_transit_lines
    WHERE line_id IS NOT NULL AND (transport_mode IS NULL OR mode_category <> 'OTHER')
), sound AS (
    SELECT * FROM sightings JOIN (SELECT DISTINCT fetch_id, source FROM departure_envelopes) USING (fetch_id)
    WHERE journey_id IS NOT NULL AND stop_point_id IS NOT NULL AND line_id IS NOT NULL AND scheduled IS NOT NULL
      AND coalesce(transport_mode IN ('METRO', 'BUS', 'TRAIN', 'TRAM', 'FERRY'), true)
), mart AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (
        PARTITION BY journey_id, stop_point_id, scheduled
        ORDER BY extracted_at DESC, fetch_id DESC, position DESC) = 1
)
SELECT 'transit_departures' AS table_name, count(*) AS row_count, count(*) FILTER (delay_minutes > 2) AS delayed,
       count(clean.line_id) AS in_catalog, count(w.place_id) AS with_weather
FROM mart
LEFT JOIN clean ON clean.source = mart.source AND clean.line_id = mart.line_id
LEFT JOIN transit_sites AS s ON mart.site_id = s.site_id
LEFT JOIN place_weather AS w ON s.place_id = w.place_id AND forecast_date = scheduled::DATE
UNION ALL
SELECT 'lines_clean', count(*), NULL, NULL, NULL FROM clean
UNION ALL
SELECT 'lines_rejected', count(*) - (SELECT count(*) FROM clean), NULL, NULL, NULL FROM stg_transit_lines
UNION ALL
SELECT 'sightings_rejected', count(*) - (SELECT count(*) FROM sound), NULL, NULL, NULL FROM sightings

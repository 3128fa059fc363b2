-- with: sightings
SELECT DISTINCT site_id, position, extracted_at, journey_id, line_designation, destination, state,
       scheduled, expected, delay_minutes
FROM sightings
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY extracted_at, fetch_id)
    FROM departure_envelopes WHERE data.departures IS NOT NULL GROUP BY site_id)

-- Every entry of every polled board.
SELECT fetch_id, position, site_id, extracted_at, entry.journey.id AS journey_id,
       entry.stop_point.id AS stop_point_id, entry.stop_point.name AS stop_name,
       entry.line.id AS line_id, entry.line.designation AS line_designation,
       entry.line.transport_mode, entry.direction_code, entry.destination, entry.state,
       entry.scheduled, entry.expected,
       (epoch_us(entry.expected) - epoch_us(entry.scheduled)) / 60000000 AS delay_minutes
FROM (
    SELECT fetch_id, site_id, extracted_at, unnest(data.departures) AS entry,
           generate_subscripts(data.departures, 1) AS position
    FROM departure_envelopes
)

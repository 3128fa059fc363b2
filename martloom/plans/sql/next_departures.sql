-- with: build_transit_departures
SELECT stop_point_id,
       row_number() OVER (
           PARTITION BY stop_point_id ORDER BY departure_time, scheduled, journey_id) AS position,
       journey_id, scheduled, departure_time,
       epoch(departure_time - TIMESTAMP '2026-03-16 08:00:00') / 60 AS minutes_until,
       line_designation, destination, state
FROM (SELECT *, coalesce(expected, scheduled) AS departure_time FROM build_transit_departures)
WHERE departure_time >= TIMESTAMP '2026-03-16 08:00:00'
QUALIFY position <= 5

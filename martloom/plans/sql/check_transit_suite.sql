-- with: sightings
SELECT 'stg_transit_departures' AS model, *, failures = 0 AS passed
FROM (
    SELECT column_name, 'not_null' AS test, failures
    FROM (
        SELECT count(*) - count(
            COLUMNS(['journey_id', 'stop_point_id', 'line_id', 'scheduled', 'expected']))
        FROM sightings
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transport_mode', 'accepted_values', count(DISTINCT transport_mode)
    FROM sightings WHERE transport_mode NOT IN ('METRO', 'BUS', 'TRAIN', 'TRAM', 'FERRY')
    UNION ALL
    SELECT 'sighting', 'unique', count(*)
    FROM (
        SELECT 1 FROM sightings
        WHERE journey_id IS NOT NULL AND stop_point_id IS NOT NULL AND scheduled IS NOT NULL
        GROUP BY fetch_id, journey_id, stop_point_id, scheduled HAVING count(*) > 1
    )
)

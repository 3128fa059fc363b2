-- with: sightings
SELECT * EXCLUDE (direction_code) FROM sightings
